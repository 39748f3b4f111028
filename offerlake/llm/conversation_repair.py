r"""Repairs the turn structure of conversations at the least cost.

A well-formed conversation is empty, or an optional system turn followed by
user and assistant turns in alternation: role initials ``(s?(ua)+)?``. Turns may
be kept, given another role or deleted, and empty ones may be inserted.

The grammar is in Chomsky normal form. Its symbols stand for "this span leads
from one state to another", where the state is the role of the last turn, and
every rule joins two such symbols that meet in a state. A cell of the chart
holds, for one span of turns, the least ``(cost, audit)`` of each symbol, and
insertions close every single turn's cell on both sides. Cells of neighbouring
spans are combined bottom-up, spans of equal length together. Symbols that meet
in a state derive a span through any of its splits, so one split is enough and
a conversation takes time in proportion to its turns.

Two audits of one span and equal cost differ before either ends, because a
longer one holds more insertions and so costs more. The least audit of a whole
is therefore made of the least audits of its parts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: ASCII white space; texts of nothing else are blank.
SPACE = r"\x20\x09-\x0D"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: States that a turn of each role initial may follow, and the state it leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": ((START,), SYSTEM), "u": ((START, SYSTEM, ASSISTANT), USER), "a": ((USER,), ASSISTANT)}
NAMES = {USER: "user", ASSISTANT: "assistant"}

Cell = dict[tuple[int, int], tuple[int, str]]


def _join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans taken as one."""
    out: Cell = {}
    for (begin, middle), (cost, audit) in left.items():
        for (meet, end), (more, rest) in right.items():
            if meet == middle:
                found = (cost + more, audit + rest)
                out[begin, end] = min(out.get((begin, end), found), found)
    return out


def _steps(initial: str, cost: int, edit: str) -> Cell:
    before, after = FOLLOWS.get(initial, ((), START))
    return {(state, after): (cost, edit) for state in before}


STAY: Cell = {(state, state): (0, "") for state in range(4)}
_INSERT = STAY | _steps("u", INSERT_COST, "I") | _steps("a", INSERT_COST, "I")
#: What insertions alone can do between two turns; more than two are never cheaper.
INSERTIONS = _join(_INSERT, _INSERT)


def _turn_cell(initial: str, fault: str) -> Cell:
    cell = {(state, state): (DELETE_COST, "D") for state in range(4)}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for option in (_steps("u", REROLE_COST + extra, "R"), _steps("a", REROLE_COST + extra, "R"),
                       _steps(initial, extra, "K")):
            cell |= {k: min(v, cell.get(k, v)) for k, v in option.items()}
    return _join(_join(INSERTIONS, cell), INSERTIONS)


def cheapest_edits(initials: list[str], faults: list[str]) -> tuple[int, str]:
    """Least cost of a repair and its edits' initials in order: (K)eep,
    (R)erole, (D)elete, (I)nsert; of equal costs the ASCII-least."""
    turns = list(zip(initials, faults))
    cells = {turn: _turn_cell(*turn) for turn in set(turns)}
    spans = [cells[turn] for turn in turns] or [INSERTIONS]
    while len(spans) > 1:
        odd = spans[len(spans) & ~1:]
        spans = [_join(a, b) for a, b in zip(spans[::2], spans[1::2])] + odd
    return min(spans[0][k] for k in ((START, START), (START, ASSISTANT)) if k in spans[0])


def _replay(initials: list[str], audit: str) -> tuple[list[str | None], list[int | None]]:
    """New role (None: as it was) and source row (None: inserted) of each turn
    that the edits leave. Only one role can stand at each place."""
    roles, rows, state, at = [], [], START, 0
    for edit in audit:
        if edit in "RI":
            state = ASSISTANT if state == USER else USER
        elif edit == "K":
            state = FOLLOWS[initials[at]][1]
        if edit != "D":
            roles.append(None if edit == "K" else NAMES[state])
            rows.append(None if edit == "I" else at)
        at += edit != "I"
    return roles, rows


REPAIR = T.StructType([
    T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()),
    T.StructField("roles", T.ArrayType(T.StringType())), T.StructField("rows", T.ArrayType(T.IntegerType()))])


@F.arrow_udf(REPAIR)
def _repair(initials: pa.Array, faults: pa.Array) -> pa.Array:
    out = []
    for roles, found in zip(initials.to_pylist(), faults.to_pylist()):
        cost, audit = cheapest_edits(roles, found)
        new_roles, rows = _replay(roles, audit)
        out.append({"cost": cost, "audit": audit, "roles": new_roles, "rows": rows})
    return pa.array(out, type=to_arrow_type(REPAIR))


def _first_fault(earlier: Column) -> Column:
    return (F.when(~F.rlike("text", F.lit(f"[^{SPACE}]")), "blank")
            .when(earlier > 0, "duplicate")
            .when(~F.rlike("text", F.lit(rf"[.!?][{SPACE}]*\z")), "truncated")
            .otherwise(""))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and repaired turns of each conversation.

    ``turns`` holds ``conv_id, turn, role, text``; other columns are ignored.
    Rows go by ``turn``, nulls first, equal ones by role and text. Null roles
    and texts are empty; a role that is none of the grammar's is never kept.

    Returns ``conv_id``; ``gaps`` (missing turn numbers); the rows whose first
    fault is ``blank`` (no visible character), ``duplicate`` (role and text
    seen earlier) or ``truncated`` (no ``.!?`` at the end); ``illegal`` pairs of
    neighbouring roles; ``cost`` and ``audit`` of the repair; and ``repaired``,
    the turns ``role, text`` it leaves. Blank and duplicate rows are always
    deleted. A conversation is one output value, so it must fit into one task;
    an empty table gives an empty result.
    """
    same = W.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id")
            .withColumn("fault", _first_fault(F.row_number().over(same) - 1)))
    held = (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", "role", "text", "fault"))).alias("t"))
            .withColumn("initials", F.transform("t", lambda r: F.left(r["role"], F.lit(1))))
            .withColumn("faults", F.transform("t", lambda r: r["fault"])))
    numbers = F.filter(F.transform("t", lambda r: r["turn"]), lambda n: n.isNotNull())
    pairs = F.zip_with(F.slice("initials", F.lit(1), F.size("t") - 1),
                       F.slice("initials", F.lit(2), F.size("t") - 1), lambda a, b: F.concat(a, b))

    def having(fault: str) -> Column:
        return F.size(F.filter("faults", lambda f: f == fault)).cast("long").alias(fault)

    repaired = F.zip_with("fix.roles", "fix.rows", lambda role, at: F.struct(
        F.coalesce(role, F.get("t", at)["role"]).alias("role"),
        F.coalesce(F.get("t", at)["text"], F.lit("")).alias("text")))
    return held.withColumn("fix", _repair("initials", "faults")).select(
        "conv_id",
        F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)),
                   F.lit(0)).cast("long").alias("gaps"),
        having("blank"), having("duplicate"), having("truncated"),
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "fix.cost", "fix.audit", repaired.alias("repaired"))
