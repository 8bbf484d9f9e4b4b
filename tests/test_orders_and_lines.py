"""Game-order CSV modes, raw-line tagging, strict and lenient readers, on hand-made lines."""

from __future__ import annotations

import pytest

from tallyframe.operators import game_orders as O
from tallyframe.sources import order_lines

# Made-up order lines: quoted and unquoted values, a missing game id and location,
# a short row, a quoted comma, a carriage return and an extra field.
ORDER_CSV = [
    '"1","1","MOVE","Belgium","Holland","","1","","1"',
    '"1","2","MOVE","Belgium","Holland","","0","","2"',
    ',"3","MOVE","Belgium","Holland","","1","","3"',
    '"2","4","MOVE","Ruhr","Holland","","1","","1"',
    '"2","5","MOVE","Ruhr","holland","","1","","2"',
    '"2","6","MOVE","Kiel",Holland,"","1","","3"',
    '"3","7","MOVE",,"Holland","","1","","1"',
    '"3","8","HOLD","Holland"',
    '"4","9","MOVE","Spain (NC)","Holland","","1","Bounced, then held","4"\r',
    '"4","10","MOVE","Spain","Holland","","1","","4","extra"',
]


def order_line_table(spark):
    return spark.createDataFrame(list(enumerate(ORDER_CSV)), "line_no bigint, line string")


def counts(df):
    return [(r.location, r.order_count) for r in df.collect()]


def test_quotes_kept_mode(spark):
    orders = order_lines.read_game_orders(order_line_table(spark), keep_quotes=True)
    assert counts(O.orders_into_target(orders, '"Holland"')) == [
        (None, 1), ('"Belgium"', 2), ('"Ruhr"', 1), ('"Spain (NC)"', 1), ('"Spain"', 1)]
    row = orders.where("line_no = 8").first()
    # The comma inside the quoted reason splits it when quotes are not parsed.
    assert (row.reason, row.turn_num) == ('"Bounced', ' then held"')


def test_ordinary_quoting_mode(spark):
    orders = order_lines.read_game_orders(order_line_table(spark), keep_quotes=False)
    assert counts(O.orders_into_target(orders, "Holland")) == [
        (None, 1), ("Belgium", 2), ("Kiel", 1), ("Ruhr", 1), ("Spain", 1), ("Spain (NC)", 1)]
    row = orders.where("line_no = 8").first()
    assert (row.reason, row.turn_num, row.target_dest) == ("Bounced, then held", "4", "")
    short = orders.where("line_no = 7").first()
    assert (short.location, short.target, short.target_dest) == ("Holland", None, None)


def test_short_rows_and_normalised_counts(spark):
    lines = order_line_table(spark)
    assert [(r.line_no, r.field_count) for r in order_lines.short_order_rows(lines).collect()] == [(7, 4), (8, 10), (9, 10)]
    orders = order_lines.read_game_orders(lines, keep_quotes=True)
    normal = {r.location: r.order_count for r in O.orders_into_target_normalized(orders, "Holland").collect()}
    assert normal == {None: 1, "belgium": 2, "ruhr": 2, "kiel": 1, "spain (nc)": 1, "spain": 1}


def test_group_orders_bag_sorted_with_repeats(spark):
    orders = order_lines.read_game_orders(order_line_table(spark), keep_quotes=True)
    doubled = orders.drop("line_no").unionByName(orders.drop("line_no").where("unit_id = '\"1\"'"))
    bags = {r.location: r for r in O.group_orders(doubled).collect()}
    belgium = bags['"Belgium"']
    assert belgium.order_rows == 4
    assert [o.game_id for o in belgium.orders] == [None, '"1"', '"1"', '"1"']


def brute_force_csv(line: str) -> list[str | None]:
    """Reference parse of one record: quotes removed, empty unquoted fields as None."""
    fields, buf, quoted, in_quotes, i = [], [], False, False, 0
    while i < len(line):
        ch = line[i]
        if in_quotes:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                buf.append('"')
                i += 1
            elif ch == '"':
                in_quotes = False
            else:
                buf.append(ch)
        elif ch == '"' and not buf:
            in_quotes, quoted = True, True
        elif ch == ",":
            fields.append("".join(buf) if buf or quoted else None)
            buf, quoted = [], False
        else:
            buf.append(ch)
        i += 1
    fields.append("".join(buf) if buf or quoted else None)
    return (fields + [None] * 9)[:9]


def test_ordinary_quoting_matches_a_brute_force_parse(spark, odd):
    lines = spark.read.parquet(f"{odd}/order_lines.parquet")
    parsed = order_lines.read_game_orders(lines, keep_quotes=False).collect()
    raw = {r.line_no: r.line for r in lines.collect()}
    mismatches = []
    for row in parsed:
        text = raw[row.line_no]
        text = text[:-1] if text.endswith("\r") else text
        want = brute_force_csv(text)
        if list(row)[1:] != want:
            mismatches.append((text, list(row)[1:], want))
    assert not mismatches, mismatches[:3]


# Made-up raw lines covering every tagging rule; catalog titles are Latin-1 bytes.
RAW_LINES = [
    ("ratings.tsv", b"196\t242\t3\t881250949"),
    ("ratings.tsv", b"0012\t0012\t4\t881250950\r"),
    ("ratings.tsv", b""),
    ("ratings.tsv", b"1\t2\t3"),
    ("ratings.tsv", b"1\t2\t3\t4\t5"),
    ("ratings.tsv", b"1\tx12\t3\t4"),
    ("catalog.psv", b"12|Caf\xe9 Noir (1990)|01-Jan-1990||http://x|" + b"|".join([b"0"] * 5 + [b"1"] + [b"0"] * 13)),
    ("catalog.psv", b"12|Caf\xe9 Noir (1990)|01-Jan-1990||http://x|" + b"|".join([b"0"] * 5 + [b"1"] + [b"0"] * 13)),
    ("catalog.psv", b"13|Short|" + b"|".join([b"0"] * 21)),
    ("catalog.psv", b"14|Long|" + b"|".join([b"0"] * 23)),
    ("catalog.psv", b"abc|Bad id|||u|" + b"|".join([b"0"] * 19)),
    ("mixed.txt", b"60\t12|a|b|c|d|e|f|g\t4|h|i|j|k|l|m|n|o\t1087581073|p|q|r|s|t|u|v"),
    ("mixed.txt", b"7\t12|a|b|c|d|e|f|g\t4|h|i|j|k|l|m|n|o\t1|p|q|r|s|t|u|v|w"),
    ("mixed.txt", b"free text without separators"),
]


def raw_table(spark):
    rows = [(i, src, bytearray(b)) for i, (src, b) in enumerate(RAW_LINES)]
    return spark.createDataFrame(rows, "line_no bigint, source string, line binary")


def test_unquoted_holland_counts_match_a_brute_force_count(spark, odd):
    from collections import Counter

    from tallyframe.plans import orders as order_jobs

    lines = spark.read.parquet(f"{odd}/order_lines.parquet").collect()
    expected = Counter()
    for row in lines:
        text = row.line[:-1] if row.line.endswith("\r") else row.line
        fields = brute_force_csv(text)
        if fields[4] == "Holland":
            expected[fields[3]] += 0 if fields[0] is None else 1
            expected.setdefault(fields[3], 0)
    got = order_jobs.orders_into_holland_unquoted(spark, odd).collect()
    assert {r.location: r.order_count for r in got} == dict(expected)
    assert all(r.target == "Holland" for r in got)
    locations = [r.location for r in got]
    assert locations == [None] * (None in expected) + sorted(k for k in expected if k is not None)
