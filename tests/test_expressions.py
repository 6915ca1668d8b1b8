"""Column expressions on hand-made rows, including odd ones. All values are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.functions.text import name_key, parse_amount, utc_iso
from claimlens.operators import extract, progress, reshape


@pytest.mark.parametrize(
    "text,total",
    [
        ("Mostrando 1 a 15 de 14.293 precatórios", 14293),
        ("1 DE 2 PRECATÓRIOS (página 9)", 2),
        ("EXIBINDO 1 A 15 DE 135 PRECATÓRIOS", 135),
        ("Total de 7.", 7),
        ("Página 1 de 3", 3),
        ("Foram 12 itens.", None),
        ("Foram listados ...", None),
        ("265 registro(s) encontrado(s)", 265),
        ("Nenhum registro encontrado.", None),
        ("", None),
        (None, None),
        ("de . registros e total de 9", None),
    ],
)
def test_declared_total_patterns(spark, text, total):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(extract.declared_total(F.col("t"))).head()[0] == total


def _fields(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(reshape.detail_field_map("t")).head()[0]


def test_labelled_fields(spark):
    assert _fields(spark, "Origem: X\nOrigem: Y")["Origem"] == "Y"
    assert _fields(spark, "Origem:\nX")["Origem"] == ""
    assert _fields(spark, "Origem")["Origem"] == "Sim"
    assert _fields(spark, "Origem: aOrigem:b")["Origem"] == "ab"
    assert _fields(spark, "Ordem Cronológica: 5")["Ordem Cronológica"] == ": 5"
    assert _fields(spark, "Ordem Cronológica")["Ordem Cronológica"] == ""
    assert _fields(spark, "origem: X") == {}
    assert _fields(spark, "") == {}
    got = _fields(spark, "  Valor de formação do Precatório (Valor de Face):  R$ 1,00 \n Processo SEI nº: 9")
    assert got == {"Valor de Face": "R$ 1,00", "Processo SEI": "9"}


def _flat(spark, headers, rows):
    df = spark.createDataFrame([(headers, rows)], "h array<string>, r array<array<string>>")
    return reshape.with_flat_subtable(df, "h", "r", "f").select("f.*").head().asDict()


def test_subtable_flattening(spark):
    assert _flat(spark, ["X"], [["k", "1", "x"], ["k", "2"]])["fields"] == {"Subtabela - k": "2"}
    assert _flat(spark, [], [["a = b=c"]])["fields"] == {"Subtabela - a": "b=c"}
    assert _flat(spark, ["H", "J"], [["a", "b"]])["fields"] == {"Subtabela - a": "b"}
    got = _flat(spark, ["H", "J"], [["", "1"], ["", "2"]])
    assert got["fields"] == {"Subtabela - H": "", "Subtabela - J": "1 | 2"}
    got = _flat(spark, [], [["x"], ["", "y"]])
    assert got["fields"] == {} and got["sub_rows_text"] == "x | ; y" and got["has_subtable"]
    got = _flat(spark, [], [])
    assert got == {"has_subtable": False, "fields": {}, "sub_rows_text": ""}


def test_bound_cells_short_long_and_duplicate_headers(spark):
    df = spark.createDataFrame(
        [(["A", "B", "A"], ["1", "2", "3", "4"]), (["A", "B"], ["1"])], "h array<string>, c array<string>"
    )
    got = [r[0] for r in df.select(reshape.bound_cells("h", "c")).collect()]
    assert got == [{"A": "3", "B": "2"}, {"A": "1"}]


def test_resume_points_rules(spark):
    rows = [(1, 1, 0, 1), (2, 2, 14, 3), (3, 3, 15, 1), (4, 4, None, 4), (5, 5, None, None)]
    blank = {n: None for n in schemas.CLAIM_LEDGER.fieldNames()}
    data = [dict(blank, id=i, entity_num=e, row_pos=r, page_no=p) for i, e, r, p in rows]
    ledger = spark.createDataFrame(data, schemas.CLAIM_LEDGER)
    got = {r.entity_num: (r.resume_page, r.resume_row) for r in progress.resume_points(ledger).collect()}
    assert got == {1: (1, 1), 2: (2, 0), 3: (2, 1), 4: (4, 0)}


def test_amount_parsing(spark):
    df = spark.createDataFrame([("R$ 1.234,56",), ("R$ 12,00",), ("abc",), ("",), (None,), ("1e5",)], "a string")
    got = [r[0] for r in df.select(parse_amount(F.col("a")).cast("string")).collect()]
    assert got == ["1234.56", "12.00", None, None, None, None]


def test_name_key_ignores_case_spacing_and_form(spark):
    df = spark.createDataFrame([("José  da Silva",), ("JOSÉ DA SILVA",), (" josé da\tsilva ",)], "n string")
    keys = {r[0] for r in df.select(name_key(F.col("n"))).collect()}
    assert keys == {"josé da silva"}


def test_utc_text_ignores_session_zone(spark):
    df = spark.createDataFrame([(1767225601123456,)], "us bigint").select(F.timestamp_micros("us").alias("t"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert df.select(utc_iso("t")).head()[0] == "2026-01-01T00:00:01.123456Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
