"""Repairing the structure of conversations at the least cost.

A sound conversation may begin with a system turn; after that, user and
assistant take turns, the user first and the assistant last. Blank and repeated
turns have to go. A dynamic program over a conversation's turns finds the
cheapest edits. What a way to the end costs is one whole number: its high
digits hold the cost, its low digits the edits' letters from the first one on,
each at its own fixed place, with zeros behind the last. So the smaller number
is the cheaper way, and among equally cheap ones that with the first letters.

Long conversations are cut into pieces that are read side by side. The program
then needs two letters for each turn, not its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import islice
from os.path import commonprefix

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import map_rows, stored

#: Edits and what they cost; their letters' order decides between equal costs.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a turn that breaks off costs unless it is deleted.
BROKEN_OFF = 5
DIGITS = {letter: 1 + at for at, letter in enumerate(sorted(COSTS))}
LETTERS = "\0" + "".join(sorted(COSTS))
DIGIT_BITS = 3

#: What may follow: nothing said yet, the system, the user or the assistant spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Who has to speak next, and the state after that.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), ASSISTANT: ("user", USER), USER: ("assistant", ASSISTANT)}
ENDS = (START, ASSISTANT)

#: Faults, the first of which counts: no visible character, said before, no end of a sentence.
SOUND, BLANK, REPEATED, TRUNCATED = ".bdt"
WHITE = " \t\n\v\f\r"
#: Turns between two steps that settle what all ways have in common.
STRETCH = 128
#: A piece of a conversation ends after so many turns or characters.
PIECE_TURNS = 1000
PIECE_CHARS = 1 << 20


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for turns with these role initials and faults."""
    ways = {state: (0, "") for state in ENDS}
    settled: list[str] = []
    for end in range(len(initials), -1, -STRETCH):
        start = max(end - STRETCH, 0)
        ways = _edits_before(ways, initials[start:end], faults[start:end])
        # All ways end alike after a few turns, which keeps the numbers short.
        same = len(commonprefix([letters[::-1] for _, letters in ways.values()]))
        if same:
            settled.append(next(iter(ways.values()))[1][-same:])
            ways = {state: (cost, letters[:-same]) for state, (cost, letters) in ways.items()}
    cost, letters = ways[START]
    return cost, letters + "".join(reversed(settled))


def _edits_before(ways: dict[int, tuple[int, str]], initials: str, faults: str) -> dict[int, tuple[int, str]]:
    """Lead the cheapest ways from every state after some turns back to the states before them."""
    places = max(len(letters) for _, letters in ways.values()) + 3 * len(initials) + 2
    width = DIGIT_BITS * places
    below = (1 << width) - 1
    top = width - DIGIT_BITS

    def edit(letter: str, weight: int, extra: int = 0) -> int:
        """Put an edit before a way: its cost is added, its letter takes the first place, all others move one back."""
        return ((weight >> width) + COSTS[letter] + extra << width) | DIGITS[letter] << top | (weight & below) >> DIGIT_BITS

    def with_inserts(weights: dict[int, int]) -> dict[int, int]:
        for _ in range(2):
            weights = {state: min(option for option in (
                weights.get(state), edit(INSERT, weights[after]) if after in weights else None) if option is not None)
                for state, (_, after) in NEXT.items() if state in weights or after in weights}
        return weights

    weights = with_inserts({state: cost << width | sum(DIGITS[letter] << top - DIGIT_BITS * at for at, letter in enumerate(letters))
                            for state, (cost, letters) in ways.items()})
    for initial, fault in zip(reversed(initials), reversed(faults)):
        before = {}
        for state, (_, after) in NEXT.items():
            options = [edit(DELETE, weights[state])] if state in weights else []
            if fault not in (BLANK, REPEATED):
                extra = BROKEN_OFF if fault == TRUNCATED else 0
                kept = FOLLOWS.get(initial, {}).get(state)
                options += [edit(KEEP, weights[kept], extra)] if kept in weights else []
                options += [edit(REROLE, weights[after], extra)] if after in weights else []
            if options:
                before[state] = min(options)
        weights = with_inserts(before)
    found = {}
    for state, weight in weights.items():
        digits = f"{weight & below:0{places}o}"
        found[state] = weight >> width, "".join(LETTERS[int(digit)] for digit in digits.rstrip("0"))
    return found


@lru_cache(1 << 16)
def _known_edits(initials: str, faults: str) -> tuple[int, str]:
    """Most conversations are short and have the shape of an earlier one."""
    return cheapest_edits(initials, faults)


def _digest(role: Column, text: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.length(role), role, text), 256)


def conversation_pieces(turns: DataFrame) -> DataFrame:
    """Every conversation's turns in order, in stored pieces of bounded size.

    Each piece has its number ``part``, the role initials and faults of its
    turns as two texts, and roles and texts of those that can stay. Equal rows
    are counted before they are shuffled, and the sorted turns are cut by range,
    so neither copies nor one long conversation end up in a single task.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    said = rows.withColumn("said", _digest(F.col("role"), F.col("text"))).withColumn("at", F.struct(F.col("turn").isNotNull(), "turn"))
    first = said.groupBy(F.col("conv_id").alias("first_id"), F.col("said").alias("first_said")).agg(F.min("at").alias("first_at"))
    marked = said.join(first, F.col("conv_id").eqNullSafe(F.col("first_id")) & (F.col("said") == F.col("first_said"))).select(
        "conv_id", "turn", "role", "text", (F.col("at") > F.col("first_at")).alias("repeated"), "copies")
    # A text's beginning orders rows as the text does, and keeps the sample that finds the ranges small.
    ordered = marked.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 100)).sortWithinPartitions(
        "conv_id", "turn", "role", "text")

    def faulty_turns(rows):
        for conv_id, _, role, text, repeated, copies in rows:
            visible = text.rstrip(WHITE)
            fault = BLANK if not visible else REPEATED if repeated else SOUND if visible[-1] in ".!?" else TRUNCATED
            yield conv_id, role, text, fault
            for _ in range(copies - 1):
                yield conv_id, role, text, BLANK if fault == BLANK else REPEATED

    def cut(rows):
        part = TaskContext.get().partitionId() << 32
        piece: list[tuple] = []
        size = 0
        for turn in faulty_turns(rows):
            if piece and (turn[0] != piece[0][0] or len(piece) >= PIECE_TURNS or size >= PIECE_CHARS):
                yield written(part, piece)
                part, piece, size = part + 1, [], 0
            piece.append(turn)
            size += len(turn[2])
        if piece:
            yield written(part, piece)

    def written(part, piece):
        stay = [turn for turn in piece if turn[3] in (SOUND, TRUNCATED)]
        return (piece[0][0], part, "".join(role[:1] or " " for _, role, _, _ in piece), "".join(turn[3] for turn in piece),
                [role for _, role, _, _ in stay], [text for _, _, text, _ in stay])

    return stored(map_rows(ordered, cut, {"conv_id": "long", "part": "long", "initials": "string", "faults": "string",
                                          "roles": "array<string>", "texts": "array<string>"}, batch_rows=50), "conversation-pieces")


def repair_plans(pieces: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest edits.

    Returns ``conv_id``, the number of ``blank``, ``duplicate`` and
    ``truncated`` turns (by first fault), ``illegal`` pairs of neighbouring
    roles, ``cost``, the edits' letters ``audit``, and for each piece its
    ``part``, how many repaired turns come before it, who speaks before it, and
    its own edits.
    """
    def plan(rows):
        for conv_id, parts, all_initials, all_faults in rows:
            initials, faults = "".join(all_initials), "".join(all_faults)
            cost, audit = (_known_edits if len(initials) <= 64 else cheapest_edits)(initials, faults)
            state = turn = seen = 0
            firsts, states, edits, end = [], [], [], 0
            for letter in audit:
                if seen == end and len(edits) < len(parts):
                    end += len(all_initials[len(edits)])
                    firsts.append(turn)
                    states.append(state)
                    edits.append("")
                if letter != DELETE:
                    state = SYSTEM if letter == KEEP and initials[seen] == "s" else NEXT[state][1]
                    turn += 1
                seen += letter != INSERT
                edits[-1] += letter
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, islice(initials, 1, None)))
            yield (conv_id, *map(faults.count, (BLANK, REPEATED, TRUNCATED)), illegal, cost, audit, parts, firsts, states, edits)

    whole = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "initials", "faults"))).alias("p"))
    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), "long")
    return stored(map_rows(whole.select("conv_id", "p.part", "p.initials", "p.faults"), plan, {
        "conv_id": "long", **counts, "audit": "string", "parts": "array<long>", "firsts": "array<long>", "states": "array<int>",
        "edits": "array<string>"}, batch_rows=200), "repair-plans")


def repaired_turns(pieces: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all conversations after their edits: ``conv_id``, ``turn`` (from 0), ``role`` and ``text``."""
    def edit(rows):
        for conv_id, faults, roles, texts, turn, state, edits in rows:
            said = zip(roles, texts)
            fault = iter(faults)
            for letter in edits:
                role, text = next(said) if letter != INSERT and next(fault) in (SOUND, TRUNCATED) else ("", "")
                if letter == DELETE:
                    continue
                speaker, after = NEXT[state]
                state = SYSTEM if letter == KEEP and role[0] == "s" else after
                yield conv_id, turn, role if letter == KEEP else speaker, text
                turn += 1

    steps = plans.select(F.explode(F.arrays_zip("parts", "firsts", "states", "edits")).alias("p")).select(
        F.col("p.parts").alias("part"), "p.firsts", "p.states", "p.edits")
    return map_rows(pieces.join(steps, "part").select("conv_id", "faults", "roles", "texts", "firsts", "states", "edits"), edit,
                    {"conv_id": "long", "turn": "long", "role": "string", "text": "string"})


def turn_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation, written as lines ``role:text`` in order of its turns (``conv_id``, ``sha256``).

    A digest has to read a conversation in order, so one task reads it, turn by turn, and keeps nothing of it.
    """
    def digest(rows):
        found, last = None, None
        for conv_id, role, text in rows:
            if found is None or conv_id != last:
                if found:
                    yield last, found.hexdigest()
                found, last = sha256(), conv_id
            else:
                found.update(b"\n")
            found.update(f"{role}:{text}".encode())
        if found:
            yield last, found.hexdigest()

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn").select("conv_id", "role", "text")
    return map_rows(ordered, digest, {"conv_id": "long", "sha256": "string"})


def missing_turns(turns: DataFrame) -> DataFrame:
    """How many numbers each conversation lacks between its first and last turn (``conv_id``, ``gaps``)."""
    numbers = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long")).distinct().groupBy("conv_id")
    span = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    return numbers.agg(F.coalesce(span, F.lit(0)).alias("gaps"))


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken by number, nulls first, then by role and text; repeated
    rows are repeated turns. A null role or text is empty. Roles are told by
    their first letter (s, u, a); a turn with another role cannot stay as it
    is. Rows without a conversation id form one conversation. Texts are read
    whole. Other columns are left out. An empty table gives an empty report.
    """
    pieces = conversation_pieces(turns)
    plans = repair_plans(pieces)
    digests = turn_digests(repaired_turns(pieces, plans)).withColumnRenamed("conv_id", "digest_id")
    gaps = missing_turns(turns).withColumnRenamed("conv_id", "gaps_id")
    return plans.join(gaps, F.col("conv_id").eqNullSafe(F.col("gaps_id")), "left").join(
        digests, F.col("conv_id").eqNullSafe(F.col("digest_id")), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
