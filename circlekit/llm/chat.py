"""Chat formatting with the cheapest repair of its roles.

A chat is legal if it has at most one system turn, at its start, and after it
user and assistant turns in alternation, the user first.  Real chats break
this.  Dynamic programming over the legal sequences finds the cheapest repair:
a turn can keep its role, take another one, or join the turn before it, and
empty turns can be put in between.

The least cost between two states is all that the rest of a chat needs to know
about a stretch of turns.  A chat of any length is therefore solved in
stretches, in parallel: first the costs of each stretch between all states,
then the cheapest states at their borders, and then each stretch by itself.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"
ROLES = ("system", "user", "assistant")
STATES = (START, *ROLES)
#: Roles that may follow each state.
FOLLOWS = {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}


@dataclass(frozen=True)
class Costs:
    """Price of each repair.  Equal totals are decided by the order of roles."""

    merge: float = 1.0
    relabel: float = 3.0
    insert: float = 2.0


@dataclass(frozen=True)
class Template:
    """How turns are written."""

    opening: dict[str, str] = field(default_factory=lambda: {r: f"<|{r}|>\n" for r in ROLES})
    closing: str = "<|end|>\n"
    joint: str = "\n"


def _inserted(state: str, role: str) -> tuple[str, ...] | None:
    """Fewest empty turns between ``state`` and a turn of ``role``; None if there is no way."""
    ways = [()]
    while ways and len(ways[0]) <= len(ROLES):
        for way in ways:
            if role in FOLLOWS[way[-1] if way else state]:
                return way
        ways = [(*way, r) for way in ways for r in FOLLOWS[way[-1] if way else state]]
    return None


GAPS = {(s, r): _inserted(s, r) for s in STATES for r in ROLES}


def _steps(role: str | None, costs: Costs) -> list[tuple[str, str, float]]:
    """All (state before, role given, cost) of a turn."""
    steps = []
    for before in STATES:
        for given in ROLES:
            if given == "system" != role:
                continue  # no turn is made an instruction that was not one
            change = 0.0 if given == role else costs.relabel
            if before == given:
                steps.append((before, given, change + costs.merge))
            elif (gap := GAPS[before, given]) is not None:
                steps.append((before, given, change + costs.insert * len(gap)))
    return steps


def solve(roles: list[str | None], start: str, costs: Costs) -> tuple[dict[str, float], list[dict[str, str]]]:
    """Least cost of reaching each state from ``start``, and the state before each turn on the way."""
    best, back = {start: 0.0}, []
    known: dict[str | None, list[tuple[str, str, float]]] = {}
    for role in roles:
        if role not in known:
            known[role] = _steps(role, costs)
        reached: dict[str, float] = {}
        came: dict[str, str] = {}
        for before, given, cost in known[role]:
            if before in best and best[before] + cost < reached.get(given, float("inf")):
                reached[given], came[given] = best[before] + cost, before
        best = reached
        back.append(came)
    return best, back


def repair(roles: list[str | None], start: str, end: str | None, costs: Costs) -> list[str]:
    """The role given to each turn by the cheapest repair from ``start`` to ``end`` (None: any)."""
    best, back = solve(roles, start, costs)
    state, given = end or min(best, key=lambda s: (best[s], STATES.index(s)), default=start), []
    for came in reversed(back):
        given.append(state)
        state = came[state]
    return given[::-1]


def _write(texts: list[str], roles: list[str], start: str, template: Template) -> tuple[str, int, int]:
    """(the turns as text, how many were joined, how many empty ones were put in)."""
    out, state, joined, added = [], start, 0, 0
    for text, role in zip(texts, roles):
        if role == state:
            out.append(template.joint)
            joined += 1
        else:
            if state != START:
                out.append(template.closing)
            for empty in GAPS[state, role]:
                out.append(template.opening[empty] + template.closing)
                added += 1
            out.append(template.opening[role])
        out.append(text)
        state = role
    return "".join(out), joined, added


def format_chats(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text", costs: Costs = Costs(), template: Template = Template(),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Repair and render every conversation.

    Returns ``conv_id``, ``part``, ``text``, ``n_turns``, ``merged``,
    ``relabelled`` and ``inserted``.  A conversation is one row with part 0,
    unless its turn numbers span more than ``turns_per_part``: then its text is
    the texts of its parts, in order.  Turns are ordered by number, null first,
    equal numbers by role and text.  Roles other than system, user and
    assistant, in any letter case, and null are relabelled; null texts are
    empty.  Rows without a conversation id form one conversation.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        F.lower(F.trim(role_col)).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
    )
    kind = rows.schema["conv_id"].dataType.simpleString()
    # Only conversations that span more numbers than a part holds are cut, from their first turn on.
    long_ = rows.groupBy(F.col("conv_id").alias("c")).agg(
        F.min("turn").alias("first"), F.max("turn").alias("final")).where(F.col("final") - F.col("first") >= turns_per_part)
    part = F.coalesce(F.floor((F.col("turn") - F.col("first")) / turns_per_part), F.lit(0)).cast("long")
    rows = rows.join(long_, F.col("conv_id").eqNullSafe(F.col("c")), "left").select(
        rows["*"], part.alias("part"), F.col("first").isNotNull().alias("cut"))

    def borders(conv: pd.DataFrame) -> pd.DataFrame:
        """Cheapest state before and after each part, from the parts' own least costs."""
        conv = conv.sort_values("part")
        best, back = {START: 0.0}, []
        for table in conv["costs"]:
            reached, came = {}, {}
            for before, after, cost in (way.values() for way in table):
                if before in best and best[before] + cost < reached.get(after, float("inf")):
                    reached[after], came[after] = best[before] + cost, before
            best = reached
            back.append(came)
        state, ends = min(best, key=lambda s: (best[s], STATES.index(s))), []
        for came in reversed(back):
            ends.append((came[state], state))
            state = came[state]
        before, after = zip(*ends[::-1])
        return conv.assign(before=before, after=after, last=[*[False] * (len(conv) - 1), True]).drop(columns="costs")

    def part_costs(part: pd.DataFrame) -> pd.DataFrame:
        roles = part.sort_values(["turn", "role"], na_position="first")["role"].tolist()
        table = [{"before": s, "after": e, "cost": c} for s in STATES for e, c in solve(roles, s, costs)[0].items()]
        return pd.DataFrame({"conv_id": part["conv_id"].iloc[:1], "part": part["part"].iloc[:1], "costs": [table]})

    def render(part: pa.Table) -> pa.Table:
        rank = lambda value: (value is not None, value)
        turns = sorted(part.select(["turn", "role", "text"]).to_pylist(),
                       key=lambda t: (rank(t["turn"]), rank(t["role"]), t["text"]))
        before, after, last = (part[name][0].as_py() for name in ("before", "after", "last"))
        roles = [t["role"] for t in turns]
        given = repair(roles, before or START, after, costs)
        text, merged, inserted = _write([t["text"] for t in turns], given, before or START, template)
        relabelled = sum(a != b for a, b in zip(roles, given))
        counts = {"n_turns": len(turns), "merged": merged, "relabelled": relabelled, "inserted": inserted}
        return pa.Table.from_arrays(
            [part["conv_id"].slice(0, 1), part["part"].slice(0, 1),
             pa.array([text + (template.closing if last else "")], pa.string()),
             *[pa.array([n], pa.int64()) for n in counts.values()]],
            names=["conv_id", "part", "text", *counts],
        )

    # Only conversations with several parts need the states at their borders.
    known = (
        rows.where("cut").select("conv_id", "part", "turn", "role")
        .groupBy("conv_id", "part")
        .applyInPandas(part_costs, f"conv_id {kind}, part long, "
                                   "costs array<struct<before:string,after:string,cost:double>>")
        .groupBy("conv_id")
        .applyInPandas(borders, f"conv_id {kind}, part long, before string, after string, last boolean")
        .select(F.col("conv_id").alias("c"), F.col("part").alias("p"), "before", "after", "last")
    )
    return (
        rows.join(known, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")), "left")
        .drop("c", "p", "cut").withColumn("last", F.coalesce("last", F.lit(True)))
        .groupBy("conv_id", "part")
        .applyInArrow(render, f"conv_id {kind}, part long, text string, n_turns long, merged long, "
                               "relabelled long, inserted long")
    )
