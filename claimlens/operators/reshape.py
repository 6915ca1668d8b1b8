"""Reshaping extracted parts into fields, all with native array and map expressions.

Last-wins semantics over ragged arrays are written so that no expression can
throw on duplicate keys or short rows: maps are built by a fold that replaces
a key instead of adding it twice, and cells are read with `get`, which gives
NULL past the end. Expensive intermediate arrays are bound to columns before
several expressions read them, so Spark evaluates them once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens import layout
from claimlens.functions.text import USTRIP_PATTERN


def sql_text(s: str) -> str:
    """A Spark SQL string literal holding exactly `s`."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"


def _strip(x: str) -> str:
    """SQL text of ustrip(x)."""
    return f"regexp_replace({x}, {sql_text(USTRIP_PATTERN)}, '')"


def _last_wins_sql(entries: str) -> str:
    return (
        f"aggregate({entries}, cast(map() as map<string,string>), "
        "(_acc, _e) -> map_concat(map_filter(_acc, (_k, _v) -> _k != _e.key), map(_e.key, _e.value)))"
    )


def last_wins_map(entries: str) -> Column:
    """Map from an array of (key, value) structs (SQL text), keeping each key's last entry.

    A single fold over the entries: each step drops the key from the map built
    so far and appends it again, so duplicates never meet in map_concat and the
    entries expression is evaluated once. Like the other helpers here it is
    written as SQL text, which Spark parses in one call however many branches
    the expression has.
    """
    return F.expr(_last_wins_sql(entries))


def _labelled_pairs_sql(text: str) -> str:
    lines = f"filter(transform(split({text}, {sql_text(chr(10))}), _ln -> {_strip('_ln')}), _ln -> _ln != '')"
    branches = []
    for label, name in layout.DETAIL_LABELS:
        value = _strip(f"replace(_ln, {sql_text(label)}, '')")
        branches.append(f"WHEN startswith(_ln, {sql_text(label)}) THEN named_struct('key', {sql_text(name)}, 'value', {value})")
    for label, name in layout.DETAIL_LABELS:
        bare = label[:-1] if label.endswith(":") else label
        branches.append(
            f"WHEN _ln = {sql_text(label)} OR _ln = {sql_text(bare)} "
            f"THEN named_struct('key', {sql_text(name)}, 'value', 'Sim')"
        )
    classify = "CASE " + " ".join(branches) + " END"
    return f"filter(transform({lines}, _ln -> {classify}), _p -> _p IS NOT NULL)"


def labelled_pairs(text: str) -> Column:
    """Detail-panel text (SQL text) as an array of (key, value) in line order, before last-wins.

    Lines are stripped and blank ones dropped; the first label a line starts
    with names the field, and every occurrence of the label is removed from the
    value. A line that is only a label, with or without its colon, reads "Sim".
    """
    return F.expr(_labelled_pairs_sql(text))


def detail_field_map(text: str) -> Column:
    """Labelled fields of a detail-panel text column (SQL text); later lines win."""
    return F.expr(_last_wins_sql(_labelled_pairs_sql(f"coalesce({text}, '')")))


def parse_labelled_fields(panels: DataFrame) -> DataFrame:
    """One row per (snapshot_id, field) of a detail panel's labelled lines."""
    return panels.select("snapshot_id", F.explode(detail_field_map("detail_text")).alias("field", "value"))


def _subtable_pairs_sql(rows: str) -> str:
    first, second = "get(_r, 0)", "get(_r, 1)"
    parts = f"split({first}, '=', 2)"
    pair = (
        f"CASE WHEN size(_r) >= 2 THEN named_struct('key', {_strip(first)}, 'value', {_strip(second)}) "
        f"WHEN size(_r) = 1 AND contains({first}, '=') "
        f"THEN named_struct('key', {_strip(f'get({parts}, 0)')}, 'value', {_strip(f'get({parts}, 1)')}) END"
    )
    return f"filter(transform(coalesce({rows}, array()), _r -> {pair}), _p -> _p IS NOT NULL AND _p.key != '')"


def subtable_pairs(rows: str) -> Column:
    """Subtable rows (SQL text) as (key, value) entries: two cells map 0 to 1, one cell splits at '='."""
    return F.expr(_subtable_pairs_sql(rows))


def subtable_pair_map(rows: str) -> Column:
    return F.expr(_last_wins_sql(_subtable_pairs_sql(rows)))


def parse_subtable_pairs(subtables: DataFrame) -> DataFrame:
    return subtables.select("snapshot_id", F.explode(subtable_pair_map("rows")).alias("key", "value"))


def flattened_subtable(headers: str, rows: str, pairs: str | None = None) -> Column:
    """struct(has_subtable, fields map, sub_rows_text) for one subtable (inputs as SQL text).

    Pairs win when there are any; else, with headers, each column's non-blank
    values are joined with " | "; else rows are joined cell by cell. `pairs`
    may name subtable_pairs(rows) already bound to a column.
    """
    rows = f"coalesce({rows}, cast(array() as array<array<string>>))"
    headers = f"coalesce({headers}, cast(array() as array<string>))"
    prefix = sql_text(layout.SUBTABLE_PREFIX)
    pairs = f"({_subtable_pairs_sql(rows)})" if pairs is None else pairs
    from_pairs = f"transform({pairs}, _p -> named_struct('key', concat({prefix}, _p.key), 'value', _p.value))"
    column_values = f"filter(transform({rows}, _r -> {_strip('get(_r, _i)')}), _x -> _x != '')"
    from_headers = (
        f"transform({headers}, (_h, _i) -> named_struct('key', concat({prefix}, _h), "
        f"'value', array_join({column_values}, ' | ')))"
    )
    entries = (
        f"CASE WHEN size({pairs}) > 0 THEN {from_pairs} WHEN size({headers}) > 0 THEN {from_headers} "
        "ELSE cast(array() as array<struct<key:string,value:string>>) END"
    )
    rows_text = (
        f"CASE WHEN size({pairs}) = 0 AND size({headers}) = 0 "
        f"THEN array_join(transform({rows}, _r -> array_join(_r, '; ')), ' | ') ELSE '' END"
    )
    return F.expr(
        f"named_struct('has_subtable', size({rows}) > 0, 'fields', {_last_wins_sql(entries)}, "
        f"'sub_rows_text', {rows_text})"
    )


def with_flat_subtable(df: DataFrame, headers: str, rows: str, out: str) -> DataFrame:
    """Add column `out` = flattened_subtable(headers, rows), computing the pairs once.

    The pairs feed three branches; binding them to a column first keeps Spark
    from rebuilding them for each reference.
    """
    pairs = f"_{out}_pairs"
    return df.withColumn(pairs, subtable_pairs(rows)).withColumn(
        out, flattened_subtable(headers, rows, pairs)
    ).drop(pairs)


def flatten_subtables(subtables: DataFrame) -> DataFrame:
    return with_flat_subtable(subtables, "headers", "rows", "f").select("snapshot_id", "f.*")


def bound_cells(headers: str, cells: str) -> Column:
    """Header label -> cell text (inputs as SQL text), paired by position up to the
    shorter length; the last duplicate header wins."""
    n = f"least(size({headers}), size({cells}))"
    pairs = f"transform(sequence(1, {n}), _j -> named_struct('key', element_at({headers}, _j), 'value', element_at({cells}, _j)))"
    return F.expr(
        f"CASE WHEN {headers} IS NULL OR {cells} IS NULL THEN NULL WHEN {n} > 0 THEN {_last_wins_sql(pairs)} "
        "ELSE cast(map() as map<string,string>) END"
    )


def bind_cells_to_headers(grid_rows: DataFrame, grid_headers: DataFrame) -> DataFrame:
    """Each grid row's cells bound to its own page's header labels."""
    h = grid_headers.select("snapshot_id", "headers")
    return grid_rows.join(h, "snapshot_id").select(
        "snapshot_id",
        "row_idx",
        "row_pos",
        bound_cells("headers", "cells").alias("fields"),
        (F.size("cells") != F.size("headers")).alias("width_mismatch"),
    )
