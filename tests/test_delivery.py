"""Parsing delivered text: blank lines, padding, NULL, exponents, long ids, rejects."""
import pytest

from skygrid.schemas import SOURCE_COLUMNS
from skygrid.sources.catalog_text import read_catalog_text
from skygrid.sources.delivery import accepted_records, parse_lines, plain_record_pattern, project_keys, reconcile, rejected_lines

# A made-up record: 17-digit id, padded fields, NULLs and an exponent value.
BASE = ["31000000000055783", " 455026000000 ", "4", "NULL", "NULL", "4294967327", "39.5", "1e-30", "3.6e-05",
        "-4.25", "NULL", "0.0001", "123"] + ["NULL"] * 94


def good_fields():
    f = list(BASE)
    f[35], f[75], f[76], f[77] = "56000.5", "1", "5.0", "2.0"
    return f


def line(fields):
    return ",".join(fields)


def lines_df(spark, items):
    return spark.createDataFrame([(7, i + 1, t) for i, t in enumerate(items)], "file_id long, line_no int, line string")


def test_values_survive_and_blank_lines_skip(spark):
    f = good_fields()
    f[104], f[105], f[106] = "0", "8", "0"
    text = line(f)
    parsed = parse_lines(lines_df(spark, ["\ufeff" + text + "\r", "   ", "", text]))
    ok = accepted_records(parsed).orderBy("line_no").collect()
    assert [r["line_no"] for r in ok] == [1, 4]
    r = ok[0]
    assert r["sourceId"] == 31000000000055783 and r["scienceCcdExposureId"] == 455026000000
    assert r["raSigmaForDetection"] == 1e-30 and r["decl"] == -4.25 and r["objectId"] is None
    assert parsed.where("blank").count() == 2


def test_reject_reasons_in_order(spark):
    good = good_fields()
    short = line(good[:50])
    bad = list(good)
    bad[6] = "1.2.3"
    nan = list(good)
    nan[9] = "nan "
    letter = list(good)
    letter[2] = "g"
    missing = list(good)
    missing[76] = "NULL"
    header = line([name for name, _ in SOURCE_COLUMNS])
    parsed = parse_lines(lines_df(spark, [short, line(bad), line(nan), line(letter), line(missing), header]))
    got = {r["line_no"]: r["reason"] for r in rejected_lines(parsed).collect()}
    assert got == {1: "field_count", 2: "bad_value", 3: "bad_value", 4: "bad_value",
                   5: "missing_required", 6: "bad_value"}


def test_reconcile_counts_every_file(spark):
    good = good_fields()
    parsed = parse_lines(lines_df(spark, [line(good), "", "x,y"]))
    files = spark.createDataFrame([(7, 3), (8, 0)], "file_id long, declared_lines int")
    got = {r["file_id"]: tuple(r)[1:] for r in reconcile(parsed, files).collect()}
    assert got == {7: (3, 1, 1, 1, False), 8: (0, 0, 0, 0, True)}


def test_key_projection_reads_positions_only(spark):
    keys = project_keys(lines_df(spark, [line(BASE), "12,a", "  "]),
                        {"sourceId": (0, "bigint"), "ra": (6, "double"), "decl": (9, "double")})
    got = sorted(tuple(r)[1:] for r in keys.collect())
    assert got == [(1, 31000000000055783, 39.5, -4.25), (2, 12, None, None)]


def test_catalog_text_round_trip(spark, scratch):
    schema = "id long, x double, name string"
    # Made-up catalogue text with padding, NULL and a blank line.
    with open(f"{scratch}/text.csv", "w") as fh:
        fh.write("12345678901234567, 1e-30 ,  abc  \n\n2,NULL,NULL\n")
    df = read_catalog_text(spark, f"{scratch}/text.csv", spark.createDataFrame([], schema).schema)
    assert sorted(df.collect(), key=lambda r: r["id"]) == [(2, None, None), (12345678901234567, 1e-30, "abc")]


def test_catalog_text_wrong_field_count_fails(spark, scratch):
    with open(f"{scratch}/bad.csv", "w") as fh:
        fh.write("1,2.0,a\n2,3.0\n")
    with pytest.raises(ValueError):
        read_catalog_text(spark, f"{scratch}/bad.csv",
                          spark.createDataFrame([], "id long, x double, name string").schema)


def test_whole_line_pattern_agrees_with_field_checks(spark):
    """Made-up lines: what the pattern takes is accepted, and good lines that it leaves to the field checks are as well."""
    columns, required = [("a", "bigint"), ("b", "int"), ("c", "double")], ["a"]
    cases = [("1,2,3.5", True, None), (" -1 ,NULL,\t.5e-3", True, None), ("9223372036854775807,2147483647,1.", False, None),
             ("9223372036854775808,1,1", False, "bad_value"), ("1,2147483648,1", False, "bad_value"), ("1,1,NaN", False, "bad_value"),
             ("NULL,1,1", False, "missing_required"), ("1,1,", False, "bad_value"), ("1,1", False, "field_count"), ("1,1,1,1", False, "field_count")]
    lines = spark.createDataFrame([(1, i, text) for i, (text, _, _) in enumerate(cases)], "file_id long, line_no int, line string")
    plain = lines.where(lines.line.rlike(plain_record_pattern(columns, required))).select("line_no").collect()
    assert {r[0] for r in plain} == {i for i, case in enumerate(cases) if case[1]}
    assert {r["line_no"]: r["reason"] for r in parse_lines(lines, columns, required).collect()} == {i: case[2] for i, case in enumerate(cases)}
