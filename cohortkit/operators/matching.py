"""Pairing each case with a similar control, for as many cases as the rules allow."""

from __future__ import annotations

from collections import Counter, deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import col
from cohortkit.operators.ranking import hash_rank


def pair_counts(cases: dict, controls: dict, reach: int) -> dict:
    """How many cases of each value to pair with controls of each value at most ``reach`` away.

    ``cases`` and ``controls`` count people by value. Near values are paired first. Then each
    case left over looks for a chain of cases that can each move on to another control and so
    free one for it; when no chain is left, no other pairing serves more cases.
    """
    left, free, paired = Counter(cases), Counter(controls), Counter()
    gaps = sorted(range(-reach, reach + 1), key=abs)
    for gap in gaps:
        for value in sorted(cases):
            n = min(left[value], free[value + gap])
            if n:
                paired[value, value + gap] += n
                left[value] -= n
                free[value + gap] -= n
    for value in sorted(cases):
        while left[value]:
            came_from, queue, end = {value: None}, deque([value]), None
            while queue and end is None:
                at = queue.popleft()
                for gap in gaps:
                    if free[at + gap]:
                        end = (at, at + gap)
                        break
                    for other in sorted(cases):
                        if other not in came_from and paired[other, at + gap]:
                            came_from[other] = (at, at + gap)
                            queue.append(other)
            if end is None:
                break
            # The chain, from the free control back to the case: (who, new control, old control).
            moves, (who, new) = [], end
            while came_from[who] is not None:
                before, old = came_from[who]
                moves.append((who, new, old))
                who, new = before, old
            n = min([left[value], free[end[1]], *[paired[w, old] for w, _, old in moves]])
            for w, to, old in moves:
                paired[w, to] += n
                paired[w, old] -= n
            paired[value, new] += n
            left[value] -= n
            free[end[1]] -= n
    return {pair: n for pair, n in paired.items() if n}


def match_controls(people: DataFrame, key: str, is_case: str, same, near: str, reach: int, seed: int = 0) -> DataFrame:
    """One row per case: ``key``, ``control_id`` and ``gap``, the control's ``near`` minus the
    case's; both NULL for a case without a control.

    A control equals its case in the columns ``same`` (a NULL equals nothing), differs by at
    most ``reach`` in the whole number ``near`` and serves one case only. As many cases as
    possible get one. Who pairs with whom depends on the keys and ``seed`` alone.

    People are counted by value first, and the pairing is planned on these counts, so that no
    task holds a group of people; each person then finds their partner by rank.
    """
    same = list(same)
    names = [f"s{i}" for i in range(len(same))]
    usable = people.select(
        col(key).alias("id"), col(is_case).cast("boolean").alias("is_case"), *[col(c).alias(n) for c, n in zip(same, names)],
        col(near).cast("int").alias("near")).dropna()
    counts = usable.groupBy(*names, "near").agg(F.count_if("is_case").alias("cases"), F.count_if(~F.col("is_case")).alias("controls"))

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        by_value = group.set_index("near")
        paired = pair_counts({int(v): int(n) for v, n in by_value["cases"].items() if n},
                             {int(v): int(n) for v, n in by_value["controls"].items() if n}, reach)
        case_used, control_used, out = Counter(), Counter(), []
        for (case, control), n in sorted(paired.items()):
            out.append((*group[names].iloc[0], case, control, case_used[case], control_used[control], n))
            case_used[case] += n
            control_used[control] += n
        return pd.DataFrame(out, columns=[*names, "near", "control_near", "case_from", "control_from", "n"])

    types = ", ".join(f"{n} {usable.schema[n].dataType.simpleString()}" for n in names)
    planned = counts.groupBy(*names).applyInPandas(
        plan, f"{types}, near int, control_near int, case_from long, control_from long, n long")
    group = F.to_json(F.struct("is_case", *names, "near"))
    sizes = counts.agg(F.max(F.greatest("cases", "controls"))).first()[0] or 0
    ranked = hash_rank(usable.withColumn("group", group), ["id"], seed, by="group", group_sizes={0: sizes}).drop("group")
    cases = ranked.filter("is_case").join(planned, [*names, "near"]).filter("__rank > case_from AND __rank <= case_from + n").select(
        F.col("id").alias("case_id"), *names, F.col("near").alias("case_near"), F.col("control_near").alias("near"),
        (F.col("control_from") + F.col("__rank") - F.col("case_from")).alias("__rank"))
    pairs = cases.join(ranked.filter("NOT is_case"), [*names, "near", "__rank"]).select(
        "case_id", F.col("id").alias("control_id"), (F.col("near") - F.col("case_near")).alias("gap"))
    everyone = people.filter(col(is_case)).select(col(key)).distinct()
    return everyone.join(pairs, everyone[key] == pairs["case_id"], "left").select(everyone[key], "control_id", "gap")
