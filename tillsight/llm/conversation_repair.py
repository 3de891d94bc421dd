"""Repairs the structure of conversations with the fewest edits.

A sound conversation is empty, or has turns of user and assistant in alternation, the
user first and the assistant last, and at most one system turn before them. The
cheapest edits that lead there are found by a depth-first search that gives up a
branch once it can't beat the best repair found so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrow_rows import batches_of, rows_of
from tillsight.session import ensure_checkpoint_dir

#: What the last turn so far was; a conversation may end after nothing or an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES, ENDS = (START, SYSTEM, USER, ASSISTANT), (START, ASSISTANT)
#: Which turn may follow, by its role's first letter.
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The turn to write where one is inserted or gets another role.
WRITTEN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, OPEN_END = 2, 3, 2, 1
#: Turns that are searched at once. A longer conversation is repaired in stretches for
#: each state it can be in between them, of which the cheapest sequence is taken.
STRETCH = 1 << 10
#: Roles of neighbours, by first letter.
SOUND_PAIRS = ("su", "ua", "au")


def _bounds(turns: list[tuple[str, str]], ends: tuple[int, ...]) -> list[list[float]]:
    """Below which cost the turns from each one on can't be repaired, by the state before them."""
    rest: list[float] = [0 if state in ends else float("inf") for state in STATES]
    bounds = []
    for turn in [None, *reversed(turns)]:
        if turn:
            after, rest = rest, []
            for state in STATES:
                initial, fault = turn
                least = after[state] + DELETE
                if fault not in ("blank", "duplicate"):
                    kept = after[FOLLOWS[state][initial]] if initial in FOLLOWS[state] else float("inf")
                    least = min(least, min(kept, after[WRITTEN[state]] + REROLE) + OPEN_END * (fault == "truncated"))
                rest.append(least)
        for _ in STATES:
            rest = [min(rest[state], rest[WRITTEN[state]] + INSERT) for state in STATES]
        bounds.append(rest)
    return bounds[::-1]


def cheapest_edits(turns: list[tuple[str, str]], start: int = START, ends: tuple[int, ...] = ENDS) -> tuple[int, str] | None:
    """The cost and the edits (K, R, D, I) of the cheapest repair of ``turns``, given as
    their role's first letter and their fault; of equals, the first in ASCII order.

    Prefixes that reach the same turn in the same state are compared in a table, and
    only better ones are followed any further."""
    bounds, best = _bounds(turns, ends), None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, start, 0, "")]
    while stack:
        at, state, cost, edits = stack.pop()
        if cost + bounds[at][state] == float("inf"):
            continue
        if best and (cost + bounds[at][state], edits) > best:
            continue
        if (at, state) in reached and reached[at, state] <= (cost, edits):
            continue
        reached[at, state] = cost, edits
        if at == len(turns) and state in ends and (best is None or (cost, edits) < best):
            best = cost, edits
        written = WRITTEN[state]
        steps = [(at, written, cost + INSERT, edits + "I")]
        if at < len(turns):
            initial, fault = turns[at]
            steps.append((at + 1, state, cost + DELETE, edits + "D"))
            if fault not in ("blank", "duplicate"):
                cost += OPEN_END * (fault == "truncated")
                steps.append((at + 1, written, cost + REROLE, edits + "R"))
                if initial in FOLLOWS[state]:
                    steps.append((at + 1, FOLLOWS[state][initial], cost, edits + "K"))
        # the most promising step is taken first
        stack += sorted(steps, key=lambda step: (step[2] + bounds[step[0]][step[1]], step[3]), reverse=True)
    return best


def _identity(turns: DataFrame) -> Column:
    """The same for turns that have conversation, role and text in common."""
    values = (F.coalesce(F.col(name).cast("string"), F.lit("\x01")) for name in ("conv_id", "role", "text"))
    return F.md5(F.concat_ws("\x00", *values))


def _marked(turns: DataFrame) -> DataFrame:
    """All turns without their texts: a ``position`` in the order of conversations and
    turns, and the first ``fault`` of each. A long conversation spreads over many tasks."""
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r"))
    order = ["conv_id", "turn", "role", "identity"]
    ordered = turns.select(
        "conv_id", "turn", "role", _identity(turns).alias("identity"), (text == "").alias("blank"),
        (~F.right(text, F.lit(1)).isin(".", "!", "?")).alias("open"),
    ).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("position", F.monotonically_increasing_id()).checkpoint()
    repeated = ordered.groupBy("identity").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    fault = F.when(F.col("blank"), "blank").when(F.col("position") > F.col("first"), "duplicate").when(F.col("open"), "truncated")
    return ordered.join(repeated, "identity", "left").select(
        "conv_id", "turn", "role", "identity", "position", F.coalesce(fault, F.lit("")).alias("fault"))


def _ways(stretches: DataFrame) -> DataFrame:
    """For each stretch its cheapest edits between the states at its ends, and its unsound pairs."""
    schema = pa.schema([
        ("conv_id", pa.int64()), ("stretch", pa.int64()), ("opening", pa.string()), ("closing", pa.string()), ("illegal", pa.int64()),
        ("ways", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))),
    ])

    def search(row: dict) -> dict:
        turns = [((turn["role"] or " ")[0], turn["fault"]) for turn in row["turns"]]
        initials = [initial for initial, _ in turns]
        # only a stretch that begins at a multiple of its size can continue a conversation
        starts = STATES if row["stretch"] % STRETCH == 0 else (START,)
        found = ((start, end, cheapest_edits(turns, start, (end,))) for start in starts for end in STATES)
        return {
            "conv_id": row["conv_id"], "stretch": row["stretch"], "opening": initials[0], "closing": initials[-1],
            "illegal": sum(one + two not in SOUND_PAIRS for one, two in zip(initials, initials[1:])),
            "ways": [{"start": start, "end": end, "cost": way[0], "edits": way[1]} for start, end, way in found if way],
        }

    return stretches.mapInArrow(
        lambda batches: batches_of(map(search, rows_of(batches)), schema),
        "conv_id long, stretch long, opening string, closing string, illegal long, ways array<struct<start int, end int, cost long, edits string>>")


def _plans(ways: DataFrame) -> DataFrame:
    """The cheapest way through all stretches of each conversation."""
    schema = pa.schema([
        ("conv_id", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
        ("parts", pa.list_(pa.struct([("stretch", pa.int64()), ("start", pa.int32()), ("length", pa.int32())]))),
    ])

    def join(conversation: tuple[int | None, Iterator[dict]]) -> dict:
        routes, illegal, closing = {START: (0, "", ())}, 0, ""
        for row in conversation[1]:
            illegal += row["illegal"] + bool(closing and closing + row["opening"] not in SOUND_PAIRS)
            closing, further = row["closing"], {}
            for way in row["ways"]:
                if way["start"] in routes:
                    cost, audit, parts = routes[way["start"]]
                    part = {"stretch": row["stretch"], "start": way["start"], "length": len(way["edits"])}
                    # the parts before are linked, not copied
                    route = cost + way["cost"], audit + way["edits"], (parts, part)
                    if way["end"] not in further or route[:2] < further[way["end"]][:2]:
                        further[way["end"]] = route
            routes = further
        cost, audit, parts = min((routes[end] for end in ENDS if end in routes), key=itemgetter(0, 1))
        listed = []
        while parts:
            parts, part = parts
            listed.append(part)
        return {"conv_id": conversation[0], "illegal": illegal, "cost": cost, "audit": audit, "parts": listed[::-1]}

    return ways.repartition("conv_id").sortWithinPartitions("conv_id", "stretch").mapInArrow(
        lambda batches: batches_of(map(join, groupby(rows_of(batches), itemgetter("conv_id"))), schema),
        "conv_id long, illegal long, cost long, audit string, parts array<struct<stretch long, start int, length int>>")


def _written(stretches: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that remain or are inserted, in the order of ``stretch`` and ``place``."""
    schema = pa.schema([
        ("conv_id", pa.int64()), ("stretch", pa.int64()), ("place", pa.int32()), ("role", pa.string()), ("identity", pa.string())])

    def write(row: dict) -> Iterator[dict]:
        state, turns = row["start"], iter(row["turns"])
        for place, edit in enumerate(row["edits"]):
            turn = next(turns) if edit != "I" else {"identity": None}
            if edit == "D":
                continue
            role = turn["role"] if edit == "K" else ROLES[WRITTEN[state]]
            state = FOLLOWS[state][role[0]]
            yield {"conv_id": row["conv_id"], "stretch": row["stretch"], "place": place, "role": role, "identity": turn["identity"]}

    before = F.aggregate(F.slice("parts", F.lit(1), F.col("number")), F.lit(0), lambda total, part: total + part["length"])
    parts = plans.select("audit", "parts", F.posexplode("parts").alias("number", "part")).select(
        "part.stretch", "part.start", F.substring("audit", before + 1, F.col("part.length")).alias("edits"))
    return stretches.join(parts, "stretch").mapInArrow(
        lambda batches: batches_of(chain.from_iterable(map(write, rows_of(batches))), schema),
        "conv_id long, stretch long, place int, role string, identity string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find and mend the faults of conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken in the order of ``turn``, nulls first; equal numbers in the order of
    role and a hash of the text. A turn is ``blank``, a ``duplicate`` of an earlier turn
    with the same role and text, or ``truncated`` (it does not end in ``. ! ?``); the
    first of these counts. Blank turns and duplicates are deleted. Beyond that, deleting
    a turn costs 3, giving it another role 2, inserting an empty one 2, and leaving a
    truncated one 1. Roles count by their first letter.

    Returns a report and the repaired turns. The report has one row per conversation:
    ``gaps`` in the numbers, the faults, ``illegal`` neighbours, the ``cost`` and the
    ``audit``: the first letters of the edits keep, rerole, delete, insert, of equally
    cheap ones the first in ASCII order. The turns (``role``, ``text``) are in the order
    of ``stretch`` and ``place`` within their ``conv_id``.

    A null text is empty; a null or unknown role has to be changed. Rows without an id
    are one conversation. An empty table gives empty results."""
    ensure_checkpoint_dir(turns.sparkSession)
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    marked = _marked(turns).checkpoint()
    stretches = marked.groupBy("conv_id", F.floor(F.col("position") / STRETCH).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("position", "role", "fault", "identity"))).alias("turns"))
    stretches = stretches.select("conv_id", F.col("turns")[0]["position"].alias("stretch"), "turns").checkpoint()
    plans = _plans(_ways(stretches)).checkpoint()

    fault = lambda name: F.count_if(F.col("fault") == name).alias(name)
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        fault("blank"), fault("duplicate"), fault("truncated"))
    report = counts.join(plans.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).drop("id", "parts")

    written = _written(stretches, plans).checkpoint()
    texts = turns.select(_identity(turns).alias("identity"), F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["identity"])
    repaired = written.join(texts, "identity").unionByName(written.where("identity is null").withColumn("text", F.lit("")))
    return report, repaired.select("conv_id", "stretch", "place", "role", "text")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations` for every ``conv_id`` of ``conversations``,
    with the SHA-256 of the repaired turns, written as ``role:text`` in a line each.

    Conversations without turns have zeros and the hash of nothing."""
    report, repaired = repair_conversations(turns)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashed() -> Iterator[dict]:
            for conv_id, rows in groupby(rows_of(batches), itemgetter("conv_id")):
                whole, gap = hashlib.sha256(), ""
                for row in rows:
                    whole.update(f"{gap}{row['role']}:{row['text']}".encode())
                    gap = "\n"
                yield {"id": conv_id, "repaired_sha256": whole.hexdigest()}

        yield from batches_of(hashed(), pa.schema([("id", pa.int64()), ("repaired_sha256", pa.string())]))

    hashes = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "place").mapInArrow(
        digest, "id long, repaired_sha256 string")
    every = conversations.select(F.col("conv_id").cast("long").alias("every")).distinct()
    found = every.join(report, F.col("every").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    found = found.join(hashes, F.col("every").eqNullSafe(F.col("id")), "left")
    number = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return found.select(
        F.col("every").alias("conv_id"), *map(number, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
