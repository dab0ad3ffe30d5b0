"""Tests for parsing frames, responses and CSV lines. All payloads, including malformed ones, are synthetic."""

import csv
import io
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import T0, assert_rows_equal, create_df, instant, collect_rows
from tickmart.functions.symbols import parse_symbol_list
from tickmart.ingest import analyst, assets, frames
from tickmart.sources.table import Table

VALID_TICK = {"s": "ACME", "p": 12.5, "v": 3, "t": T0, "c": ["1"]}
VALID_ROW = ("ACME", 12.5, 3.0, T0, ["1"])
TICK_VALUE_COLUMNS = ("symbol", "price", "volume", "timestamp", "conditions")
CSV_FIELDS = st.text('a,"\\# \té', max_size=4)


def make_trade_frame(*ticks) -> str:
    return json.dumps({"type": "trade", "data": list(ticks)})


def landed(spark, *payloads):
    return create_df(
        spark,
        "feed_frames",
        [(n, payload, instant(T0 + 999.9)) for n, payload in enumerate(payloads)],
    )


def make_target_responses(spark, *bodies):
    rows = [
        (n, "ACME", 200, json.dumps(body), instant(T0)) for n, body in enumerate(bodies)
    ]
    return create_df(spark, "target_responses", rows)


def test_frame_parses_to_typed_rows_with_ingest_time_truncated_to_seconds(spark):
    ticks_df = frames.valid_ticks(
        landed(spark, make_trade_frame(VALID_TICK), '{"type":"ping"}', "plain text")
    )
    assert collect_rows(ticks_df.drop("trade_id")) == [(0, 0, *VALID_ROW, instant(T0))]


def test_accepts_supported_tick_field_formats(spark):
    cases = [
        ({"p": 0, "v": -2}, ("ACME", 0.0, -2.0, T0, ["1"])),
        ({"p": "1.5", "v": "1e3", "t": str(T0)}, ("ACME", 1.5, 1000.0, T0, ["1"])),
        ({"t": T0 + 0.9, "extra": {"s": 1}}, VALID_ROW),
        ({"t": -1.9, "s": " acme "}, (" acme ", 12.5, 3.0, -1, ["1"])),
        ({"c": [1, "12", 1]}, (*VALID_ROW[:4], ["1", "12", "1"])),
        *[
            ({"c": non_array}, (*VALID_ROW[:4], []))
            for non_array in (None, "12", 7, {"a": 1})
        ],
    ]
    ticks_df = frames.valid_ticks(
        landed(
            spark, make_trade_frame(*[VALID_TICK | overrides for overrides, _ in cases])
        )
    )
    assert collect_rows(ticks_df.orderBy("tick_pos").select(*TICK_VALUE_COLUMNS)) == [
        row for _, row in cases
    ]


def test_only_invalid_ticks_are_quarantined_with_first_validation_error(spark):
    cases = [
        *[(element, "not_object") for element in (None, 7, "tick", [VALID_TICK])],
        *[(VALID_TICK | {"s": symbol}, "bad_symbol") for symbol in ("", None, 5, True)],
        *[
            (VALID_TICK | {"p": price}, "bad_price")
            for price in (None, "", "abc", "1.5d", "0x1p3", True, [1])
        ],
        (VALID_TICK | {"v": "1,5", "t": 0}, "bad_volume"),
        *[
            (VALID_TICK | {"t": timestamp}, "bad_time")
            for timestamp in (0, "0", 0.9, "12.5", "1e3", True, 1e30)
        ],
        ({key.upper(): value for key, value in VALID_TICK.items()}, "bad_symbol"),
    ]
    frames_df = landed(
        spark, make_trade_frame(*[element for element, _ in cases], VALID_TICK)
    )
    assert collect_rows(frames.valid_ticks(frames_df).select("tick_pos")) == [
        (len(cases),)
    ]
    rejects_df = frames.list_rejects(frames.rejected_frames(frames_df))
    assert_rows_equal(
        rejects_df.select("tick_pos", "reason"),
        enumerate(reason for _, reason in cases),
    )


def test_rejected_frames_preserve_payload(spark):
    valid = make_trade_frame(VALID_TICK)
    malformed = (
        None,
        "",
        "[]",
        "7",
        "null",
        valid[:-1],
        valid.replace('"', "'"),
        valid + "x",
        valid + "]",
        f"{valid},0]",
    )
    cases = [
        *[
            (payload, "malformed")
            for payload in (*malformed, valid + valid, valid.replace("]}]", "],}]"))
        ],
        *[
            (payload, "other_type")
            for payload in ("{}", valid.replace("trade", "Trade"), '{"type":["trade"]}')
        ],
        *[
            (json.dumps({"type": "trade", "data": data}), "no_data")
            for data in (None, [], VALID_TICK, "[1]")
        ],
    ]
    frames_df = landed(
        spark, *[payload for payload, _ in cases], '{"type":"ping"}', f" \n{valid}\t "
    )
    assert_rows_equal(
        frames.rejected_frames(frames_df).select(
            "payload", col("rejects")[0]["reason"]
        ),
        cases,
    )
    assert frames.valid_ticks(frames_df).count() == 1


def test_duplicate_json_keys_use_last_value(spark):
    payload = make_trade_frame(VALID_TICK).replace('"p": 12.5', '"p": 1, "p": 2')
    assert collect_rows(frames.valid_ticks(landed(spark, payload)).select("price")) == [
        (2.0,)
    ]


def test_identical_ticks_get_unique_ids_ordered_by_frame_and_position(spark):
    frame_ids = [-(2**63), -20, -3, 0, 9, 10, 255, 2**63 - 1]
    frames_df = create_df(
        spark,
        "feed_frames",
        [(n, make_trade_frame(*[VALID_TICK] * 17), instant(T0)) for n in frame_ids],
    )
    ticks_df = frames.valid_ticks(frames_df)
    assert ticks_df.select("trade_id").distinct().count() == 17 * len(frame_ids)
    assert collect_rows(
        ticks_df.orderBy("trade_id").select("frame_id", "tick_pos")
    ) == [(n, pos) for n in frame_ids for pos in range(17)]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.text(min_size=1),
            st.floats(allow_nan=False, allow_infinity=False),
            st.floats(allow_nan=False, allow_infinity=False),
            st.integers(1, 2**63 - 1),
            st.lists(st.text(), max_size=3),
        ),
        min_size=15,
    )
)
def test_tick_json_round_trip_is_lossless(spark, ticks):
    payload = make_trade_frame(
        *[dict(zip("spvtc", values, strict=True)) for values in ticks]
    )
    assert (
        collect_rows(
            frames.valid_ticks(landed(spark, payload)).select(*TICK_VALUE_COLUMNS)
        )
        == ticks
    )


def test_price_target_is_dropped_if_any_field_is_invalid(spark):
    prices = {
        "targetHigh": 30,
        "targetLow": "10.5",
        "targetMean": 20,
        "targetMedian": 0,
    }
    valid = {"symbol": "OTHER", **prices, "numberOfAnalyst": 7.9, "lastUpdated": ""}
    invalid_fields = [
        {"targetMean": 0},
        {"targetLow": None},
        {"symbol": 5},
        {"numberOfAnalyst": "7.5"},
        {"targetHigh": True},
    ]
    responses_df = make_target_responses(
        spark,
        valid,
        valid | {"targetMean": "0"},
        [valid],
        *[valid | field for field in invalid_fields],
    )
    assert_rows_equal(
        analyst.price_targets(responses_df),
        [
            (n, "OTHER", 30.0, 10.5, mean, 0.0, 7, "", instant(T0))
            for n, mean in enumerate((20.0, 0.0))
        ],
    )
    for overrides in (
        {"status": lit(203)},
        {"status": lit(None).cast("int")},
        {"request_symbol": lit("X:Y")},
    ):
        assert analyst.price_targets(responses_df.withColumns(overrides)).isEmpty()


def test_recommendations_validate_and_load_only_first_three_periods(spark):
    def make_rating(period: str, **overrides) -> dict:
        return (
            {"symbol": "ACME", "period": period}
            | dict.fromkeys(analyst.RATING_COUNT_FIELDS.values(), 1)
            | overrides
        )

    responses_df = make_target_responses(
        spark,
        [
            make_rating("b"),
            make_rating("a"),
            make_rating("a"),
            make_rating("z", hold=None),
            7,
        ],
        [make_rating("c")],
        [make_rating("d"), make_rating("e", hold=None)],
        [make_rating("f"), None],
        make_rating("g"),
        [],
    )
    recommendations_df = analyst.recommendations(responses_df).select(
        "response_id", "element_pos", "period"
    )
    assert_rows_equal(
        recommendations_df, [(0, 0, "b"), (0, 1, "a"), (0, 2, "a"), (1, 0, "c")]
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.lists(CSV_FIELDS, min_size=2, max_size=4), st.booleans()),
        min_size=60,
    )
)
def test_csv_records_round_trip(spark, records):
    def to_csv_line(fields: list[str], quote_all: bool) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
            lineterminator="",
        ).writerow(fields)
        return buffer.getvalue()

    lines_df = create_df(
        spark,
        "asset_csv_lines",
        [(n, to_csv_line(*record)) for n, record in enumerate(records)],
    )
    expected = [
        (n, *[field or None for field in fields])
        for n, (fields, _) in enumerate(records)
        if len(fields) == 3
    ]
    assert_rows_equal(assets.parse_asset_lines(lines_df), expected)


def test_asset_load_overwrites_table_and_reports_null_and_duplicate_keys(
    spark, tmp_path
):
    dimension = Table(spark, str(tmp_path / "dimension"))
    assets_csv = tmp_path / "assets.csv"
    assets_csv.write_text("OLD,Old,Stock\n")
    assert (
        assets.load_asset_dimension(
            dimension, assets.read_asset_lines(spark, str(assets_csv))
        )
        == 0
    )

    assets_csv.write_bytes(
        b"symbol,asset_name,category\r\nA,One,Stock\r\n\r\n,Two,Fund\r\nB,,\r\nA,Again,Stock\r\n"
    )
    assert (
        assets.load_asset_dimension(
            dimension, assets.read_asset_lines(spark, str(assets_csv))
        )
        == 3
    )
    assert_rows_equal(
        dimension.read().select("line_no", "symbol", "check_result"),
        [
            (2, "A", "repeated_symbol"),
            (4, None, "null_symbol"),
            (5, "B", "ok"),
            (6, "A", "repeated_symbol"),
        ],
    )


@pytest.mark.parametrize(
    ("symbols", "entries"),
    [
        (None, []),
        (" ,\t,", []),
        ("A, a,\tA\r\n,,B C", ["A", "a", "B C"]),
        ("\xa0A", ["\xa0A"]),
    ],
)
def test_parse_symbol_list_trims_and_deduplicates_entries(spark, symbols, entries):
    assert (
        spark.range(1).select(parse_symbol_list(lit(symbols).cast("string"))).first()[0]
        == entries
    )
