"""Apply many sets of equality filters to one table using equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import LookupTable
from ledgerflow.operators.pruning import any_of, build_pruning_predicates
from ledgerflow.spec import literal, quoted
from ledgerflow.storage import materialize_with_metrics

_MATCH_ALL = -1


def match_filters(
    rows: DataFrame,
    requests: DataFrame,
    field_names: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """One row per request and matching row: the request's other columns and the row's `keep`.

    `requests.filters` is a list of `field` and `wanted`, all of which must hold as exact text. A
    null, or a field that isn't in `names`, matches nothing; no filters match every row.

    Requests are grouped by shape, the fields they name. A row is first paired with the shapes whose
    first field it satisfies for some request, then joined on all of the shape's values. Work thus
    follows the number of shapes and of matches, never requests times rows.

    The values wanted of the first fields, and of any field that all requests name, are pushed to the
    scan of `rows`. If that is sorted or partitioned by such a field, the rest of it is not read.
    """
    fields_sql = f"array({', '.join(map(literal, field_names))})"
    condition_sql = f"struct(CAST(array_position({fields_sql}, f.field) - 1 AS INT) AS place, f.wanted)"
    conditions_sql = f"array_sort(array_distinct(transform(coalesce(filters, array()), f -> {condition_sql})))"
    is_satisfiable = "forall(conditions, c -> coalesce(c.place >= 0 AND c.wanted IS NOT NULL, false))"
    request_columns = [quoted(name) for name in requests.columns if name != "filters"]
    parsed_requests = (
        requests.selectExpr(*request_columns, f"{conditions_sql} AS conditions")
        .filter(is_satisfiable)
        .selectExpr(
            *request_columns,
            "conditions.place AS shape",
            "conditions.wanted AS wanted",
            f"coalesce(get(conditions, 0).place, {_MATCH_ALL}) AS anchor",
            "coalesce(get(conditions, 0).wanted, '') AS anchor_value",
        )
    )
    parsed_requests, metrics = materialize_with_metrics(
        parsed_requests,
        in_some=_filter_field_indices("bool_or", len(field_names)),
        in_all=_filter_field_indices("bool_and", len(field_names)),
        anchors=F.collect_set("anchor"),
    )
    predicates = _build_value_predicates(
        parsed_requests,
        field_names,
        {*metrics["anchors"], *metrics["in_all"]} - {_MATCH_ALL},
    )
    rows = rows.filter(
        any_of([predicates[index] for index in sorted(metrics["anchors"])])
    )
    for index in metrics["in_all"]:
        rows = rows.filter(predicates[index])

    # Prune columns that no request filters on.
    value_exprs = [
        quoted(name) if index in metrics["in_some"] else "CAST(NULL AS STRING)"
        for index, name in enumerate(field_names)
    ]

    def build_anchor_key(index: int) -> Column:
        value_sql = value_exprs[index] if index != _MATCH_ALL else literal("")
        return F.when(
            predicates[index],
            F.expr(f"named_struct('anchor', {index}, 'anchor_value', {value_sql})"),
        )

    anchor_keys = F.array(*map(build_anchor_key, metrics["anchors"] or [_MATCH_ALL]))
    candidates = rows.select(
        *map(quoted, keep),
        F.expr(f"array({', '.join(value_exprs)}) AS _values"),
        F.inline(anchor_keys),
    )
    candidates = candidates.filter("anchor IS NOT NULL")
    shapes = LookupTable(
        parsed_requests.select("anchor", "anchor_value", "shape").distinct(),
        ["anchor", "anchor_value"],
    )
    keyed_rows = shapes.join(candidates).selectExpr(
        *map(quoted, keep), "shape", "transform(shape, p -> _values[p]) AS wanted"
    )
    matches = LookupTable(
        parsed_requests.drop("anchor", "anchor_value"), ["shape", "wanted"]
    ).join(keyed_rows)
    return matches.selectExpr(*request_columns, *map(quoted, keep))


def _filter_field_indices(aggregate: str, n_fields: int) -> Column:
    """Return the indices of the fields used by any (`bool_or`) or all (`bool_and`) requests."""
    index_exprs = [
        f"IF({aggregate}(array_contains(shape, {index})), {index}, NULL)"
        for index in range(n_fields)
    ]
    return F.expr(f"array_compact(array({', '.join(index_exprs)}))")


def _build_value_predicates(
    parsed_requests: DataFrame, field_names: Sequence[str], field_indices: set[int]
) -> dict[int, Column]:
    """Build a predicate for each of `field_indices` that accepts rows with a requested value in that field."""
    requested_values = parsed_requests.selectExpr(
        "inline(arrays_zip(shape, wanted)) AS (place, value)"
    ).filter(F.col("place").isin(field_indices))
    field = F.expr(f"array({', '.join(map(literal, field_names))})[place] AS field")
    predicates_by_name = build_pruning_predicates(
        requested_values.select(field, "value")
    )
    return {
        _MATCH_ALL: F.lit(True),
        **{index: predicates_by_name[field_names[index]] for index in field_indices},
    }
