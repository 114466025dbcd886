"""Small test cases with expected results computed by hand or by a plain Python reference implementation."""

import json
import math
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from millrace.operators.mappings import DynamicTemplate, apply_templates
from millrace.plans.accounts.commands import account_commands, transfer_settlement
from millrace.plans.accounts.replay import account_snapshots
from millrace.plans.activity.streams import cart_abandonment, click_sessions
from millrace.plans.logs.discovery import mapping_inference
from millrace.plans.logs.reports import error_spikes
from millrace.plans.metrics.rates import bucket_quantiles, counter_rates
from millrace.plans.sales.windows import fraud_alerts
from millrace.plans.search.ranking import (
    bm25_search,
    bool_search,
    function_score_search,
    fuzzy_search,
)
from millrace.plans.search.typing_aids import phrase_search
from millrace.plans.text.preparation import analyze_descriptions, korean_tokens
from millrace.streaming.sessions import Sessionizer
from tests.odd_rows import after, events, lines, orders, records, samples
from tests.support import (
    assert_rows,
    data_dir,
    make_df,
    write_input,
    write_inputs,
    stored,
)


def _write_product_catalog(input_dir, *descriptions: str) -> str:
    rows = [
        {"product_id": str(i), "description": text}
        for i, text in enumerate(descriptions)
    ]
    return write_input(input_dir, "products", rows)


def test_rejected_withdrawal_preserves_balance_and_late_deposit_recomputes_outcomes(
    spark, tmp_path
):
    def make_command(command_type: str, **fields) -> dict:
        return {"type": command_type, "accountId": "a"} | fields

    input_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    commands = [make_command("CREATE_ACCOUNT", initialBalance=100)]
    commands += [make_command("WITHDRAW_MONEY", amount=amount) for amount in (150, 80)]
    write_input(
        input_dir,
        "topic_records",
        records("account-commands", *(("a", c) for c in commands)),
    )
    columns = ("offset_no", "outcome", "balance_after")
    outcomes_df = account_commands(spark, input_dir, output_dir).select(*columns)
    assert_rows(
        outcomes_df,
        [(0, "accepted", 100), (1, "insufficient_funds", 100), (2, "accepted", 20)],
    )

    late_deposit = ("a", make_command("DEPOSIT_MONEY", amount=50), 0.5)
    write_input(
        input_dir,
        "topic_records",
        records("account-commands", late_deposit, first_offset=3),
    )
    outcomes_df = (
        account_commands(spark, input_dir, output_dir)
        .select(*columns)
        .where("offset_no > 0")
    )
    assert_rows(
        outcomes_df,
        [(3, "accepted", 150), (1, "accepted", 0), (2, "insufficient_funds", 0)],
    )
    assert_rows(
        stored(spark, output_dir, "events").select("offset_no"), [(0,), (1,), (3,)]
    )


def _compute_settlement_legs_sequentially(rows: list[dict]) -> list[tuple]:
    balances, legs = {}, []
    commands = {
        (r["ts"], r["partition_no"], r["offset_no"]): r["payload"] for r in rows
    }
    for (_, *position), payload in sorted(commands.items()):
        try:
            command = json.loads(payload)
            command_type, payer = command["type"], command["accountId"]
        except (ValueError, TypeError, KeyError):
            continue
        amount = command.get("amount")
        payee = command.get("to")
        is_valid_amount = isinstance(amount, int) and amount > 0
        if command_type == "CREATE_ACCOUNT":
            balances.setdefault(payer, command.get("initialBalance") or 0)
        elif command_type == "DEPOSIT_MONEY" and payer in balances and is_valid_amount:
            balances[payer] += amount
        elif (
            command_type == "WITHDRAW_MONEY"
            and is_valid_amount
            and balances.get(payer, 0) >= amount
        ):
            balances[payer] -= amount
        elif command_type == "TRANSFER_MONEY":
            checks = {
                "not_active": payer in balances and payee in balances,
                "bad_amount": is_valid_amount,
                "insufficient_funds": is_valid_amount
                and balances.get(payer, 0) >= amount,
            }
            if reason := next(
                (name for name, passed in checks.items() if not passed), None
            ):
                legs.append(
                    (*position, "rejected", payer, 0, balances.get(payer), reason)
                )
                continue
            for leg, account, delta in (
                ("debit", payer, -amount),
                ("credit", payee, amount),
            ):
                balances[account] += delta
                legs.append((*position, leg, account, delta, balances[account], None))
    return legs


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_transfer_settlement_matches_sequential_reference(request, session, tmp_path):
    create_commands = [
        {"type": "CREATE_ACCOUNT", "accountId": name, "initialBalance": 10}
        for name in "xyz"
    ]
    transfer_cases = [
        ("x", "y", 11),
        ("y", "z", 21),
        ("x", "x", 10),
        ("x", None, 1),
        ("w", "x", 1),
        ("z", "y", 1.5),
    ]
    transfers = [
        {"type": "TRANSFER_MONEY", "accountId": a, "to": b, "amount": n}
        for a, b, n in transfer_cases
    ]
    edge_cases = records(
        "account-commands",
        *((None, command) for command in create_commands + transfers),
    )
    base_rows = pq.read_table(f"{data_dir('sf0.01')}/topic_records.parquet").to_pylist()
    rows = (
        [row for row in base_rows if row["topic"] == "account-commands"]
        + edge_cases
        + edge_cases
    )
    legs_df = transfer_settlement(
        request.getfixturevalue(session), write_input(tmp_path, "topic_records", rows)
    )
    assert_rows(legs_df, _compute_settlement_legs_sequentially(rows))


def test_account_snapshots_restore_state_as_of_version(spark, tmp_path):
    def make_event(event_type: str, version: int, **data) -> tuple:
        return "a", {
            "eventType": event_type,
            "aggregateId": "a",
            "data": data,
            "metadata": {"version": version},
        }

    history = [make_event("ACCOUNT_CREATED", 1, owner="Kim", initialBalance=1000)]
    history += [
        make_event("MONEY_DEPOSITED", version, amount=500) for version in range(2, 26)
    ]
    input_dir = write_input(
        tmp_path, "topic_records", records("account-events", *history)
    )
    state_df = account_snapshots(spark, input_dir, as_of_version=12).where(
        "kind = 'current'"
    )
    assert_rows(state_df, [("a", "current", 12, "Kim", 6500, "ACTIVE")])


def test_fraud_alerts_flag_only_the_outlier_amount(spark, tmp_path):
    rows = orders(
        *(
            ("u", "p", price, second)
            for second, price in enumerate([10.0] * 5 + [100.0])
        )
    )
    alerts_df = fraud_alerts(spark, write_input(tmp_path, "order_stream", rows))
    assert_rows(
        alerts_df.select("amount", "unusual_amount", "risk_score"),
        [(100.0, True, 30)] * 6,
    )


@pytest.mark.parametrize(("errors", "scores"), [(30, []), (40, [(3.0,)])])
def test_error_spike_requires_more_than_three_times_baseline(
    spark, tmp_path, errors, scores
):
    hours = [
        hour for hour, count in enumerate([10, 10, 10, errors]) for _ in range(count)
    ]
    logs = [
        {"log_id": i, "ts": after(3600 * hour), "level": "ERROR"}
        for i, hour in enumerate(hours)
    ]
    assert_rows(
        error_spikes(spark, write_input(tmp_path, "service_logs", logs)).select(
            "score"
        ),
        scores,
    )


def test_counter_reset_is_not_treated_as_decrease(spark, tmp_path):
    input_dir = write_input(
        tmp_path, "metric_samples", samples("a_total", {}, (0, 10), (60, 70), (120, 30))
    )
    rates_df = (
        counter_rates(spark, input_dir)
        .where("sample_count = 3")
        .select("rate", "instant_rate")
    )
    assert_rows(rates_df, [(0.75, 0.5)] * 6)


def test_late_click_merges_two_sessions(spark, tmp_path):
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    write_input(
        input_dir,
        "user_events",
        events(("u", "x", 0, {"page_url": "a"}), ("u", "x", 3600, {"page_url": "c"})),
    )
    assert click_sessions(spark, input_dir, output_dir).count() == 2
    write_input(
        input_dir,
        "user_events",
        events(("u", "x", 1800, {"page_url": "b"}), first_id=0),
    )
    assert_rows(
        click_sessions(spark, input_dir, output_dir),
        [("u", after(0), after(3600), 3, 3, "a", "c", 0.05)],
    )
    paths_df = stored(spark, output_dir, "paths").orderBy("ts", "event_id")
    assert [row.page_url for row in paths_df.collect()] == ["a", "b", "c"]
    sessionized_df = Sessionizer(spark, str(output_dir), 1800).paths()
    assert_rows(
        sessionized_df.select("started_at", "ended_at"), [(after(0), after(3600))] * 3
    )


def test_late_order_retracts_cart_abandonment(spark, tmp_path):
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    write_input(
        input_dir, "user_events", events(("u", "add_to_cart", 0, {"product_id": "p"}))
    )
    write_input(input_dir, "order_stream", orders(("u", "p", 1.0, 3600.001)))
    assert cart_abandonment(spark, input_dir, output_dir).count() == 1
    write_input(input_dir, "order_stream", orders(("u", "p", 1.0, -3600), first_id=0))
    assert cart_abandonment(spark, input_dir, output_dir).count() == 0


def test_bm25_ranks_shorter_document_higher_and_writes_explanations(spark, tmp_path):
    input_dir = _write_product_catalog(
        tmp_path / "data", "red fox", "red fox in a box", "red hen"
    )
    write_input(
        input_dir,
        "saved_searches",
        [{"search_id": 1, "kind": "search", "query_text": "FOX red fox"}],
    )
    red_idf = math.log(1 + 0.5 / 3.5)
    fox_idf = math.log(1 + 1.5 / 2.5)
    short_tf_norm = 2.2 / (1.3 + 0.9 * 2 / 3)
    long_tf_norm = 2.2 / (1.3 + 0.9 * 5 / 3)
    hits_df = bm25_search(spark, input_dir, tmp_path).select(
        "rank_no", "product_id", "score"
    )
    assert_rows(
        hits_df,
        [
            (1, "0", (red_idf + fox_idf) * short_tf_norm),
            (2, "1", (red_idf + fox_idf) * long_tf_norm),
            (3, "2", red_idf * short_tf_norm),
        ],
    )
    explanations_df = stored(spark, tmp_path, "explanations").where("product_id = '1'")
    expected = [
        ("red", 3, red_idf, red_idf / (red_idf + fox_idf)),
        ("fox", 2, fox_idf, fox_idf / (red_idf + fox_idf)),
    ]
    assert_rows(explanations_df.select("term", "df", "idf", "share"), expected)


def test_phrase_slop_counts_intervening_words_and_transpositions(spark, tmp_path):
    input_dir = _write_product_catalog(
        tmp_path, "a b", "a x b", "b a", "a x x x b", "a"
    )
    write_input(
        input_dir, "saved_searches", [(0, "search", "a b"), (1, "search", "a a")]
    )
    assert_rows(
        phrase_search(spark, input_dir), [(0, "0", 0), (0, "1", 1), (0, "2", 2)]
    )


def test_analyzer_preserves_position_gaps_and_stems_tokens(spark, tmp_path):
    input_dir = _write_product_catalog(tmp_path, "The Quíck BROWN foxes jumped!")
    rules = [
        ("stop", "the"),
        ("suffix", "s"),
        ("suffix", "es"),
        ("suffix", "xes", "?"),
        ("suffix", "ed"),
    ]
    rules += [("synonym", "brown foxes", "animals"), ("synonym", "the quick", "never")]
    write_input(input_dir, "text_rules", [(i, *rule) for i, rule in enumerate(rules)])
    expected = [("quick", 1), ("brown", 2), ("animal", 2), ("fox", 3), ("jump", 4)]
    assert_rows(analyze_descriptions(spark, input_dir).drop("product_id"), expected)


def test_korean_tokenizer_strips_endings_and_splits_compounds(spark, tmp_path):
    input_dir = _write_product_catalog(tmp_path, "도서관은 a 검색엔진입니다")
    rules = [
        ("도서", None, "NNG"),
        ("도서관", None, "NNG"),
        ("은", None, "J"),
        ("입니다", None, "E"),
    ]
    rules.append(("검색엔진", None, "NNP", ["검색", "엔진"]))
    write_input(
        input_dir,
        "text_rules",
        [(i, "morpheme", *rule) for i, rule in enumerate(rules)],
    )
    tokens_df = korean_tokens(spark, input_dir).select("word_no", "piece_no", "token")
    assert_rows(
        tokens_df,
        [(0, 0, "도서관"), (2, 0, "검색엔진"), (2, 1, "검색"), (2, 2, "엔진")],
    )


@pytest.mark.parametrize(
    "prices", [[999_999.99, 1_000_000.0], [250_000.0] * 4 + [250_000.01]]
)
def test_fraud_alerts_ignore_large_amounts_with_low_variance(spark, tmp_path, prices):
    rows = orders(*(("u", "p", price, second) for second, price in enumerate(prices)))
    assert fraud_alerts(spark, write_input(tmp_path, "order_stream", rows)).isEmpty()


def test_mapping_inference_handles_every_valid_json_object(spark, tmp_path):
    # Synthetic log lines covering extreme values and deliberately malformed JSON.
    nested_json = '{"deep":' + "[" * 20_000 + '{"in": 1.5}, "]"' + "]" * 20_000 + "}"
    numeric_json = f'{{"big": {"9" * 5000}, "whole": [1.50e1, 1e999999999999999999999, -0.0], "part": 10e-2}}'
    json_lines = [
        nested_json,
        nested_json[:-1],
        nested_json.replace("1.5", "NaN"),
        numeric_json,
        r'{"k\ud83d": 1, "k\ud83e": 2}',
        '{"a": NaN}',
    ]
    mappings_df = mapping_inference(
        spark, write_input(tmp_path, "log_lines", lines("json", "a.log", *json_lines))
    )
    expected = {
        "deep": "text",
        "deep.in": "float",
        "big": "long",
        "whole": "long",
        "part": "float",
        "k�": "long",
    }
    assert_rows(
        mappings_df.select("path", "detected_type", "doc_count"),
        [(*field, 1) for field in expected.items()],
    )


def test_dynamic_templates_cast_matching_columns(spark):
    df = make_df(
        spark,
        "hit_count bigint, wait_ms string, note_ms string, n bigint",
        [(3, "1.5", "slow", 4)],
    )
    templates = [
        DynamicTemplate("*_count", "long", "keyword"),
        DynamicTemplate("*_ms", "text", "float"),
        DynamicTemplate("w*", "*", "date"),
    ]
    assert_rows(apply_templates(df, templates), [("3", 1.5, None, 4)])


def test_latency_quantile_is_interpolated_within_bucket(spark, tmp_path):
    metric = "http_request_duration_seconds_bucket"
    rows = []
    for upper_bound, rate in (("1", 90), ("2", 98), ("+Inf", 100)):
        rows += samples(
            metric, {"service": "s", "le": upper_bound}, (0, 0), (240, 240 * rate)
        )
    quantiles_df = bucket_quantiles(
        spark, write_input(tmp_path, "metric_samples", rows)
    )
    assert_rows(quantiles_df, [("s", after(240), 100.0, 1.625, 2.0)])


def test_search_options_affect_matching_and_scoring(spark, tmp_path):
    product = {
        "product_id": "p",
        "name": "lamp",
        "description": "brass",
        "price": Decimal(5),
        "is_available": True,
    }
    input_dir = write_inputs(
        tmp_path, products=[product], saved_searches=[(1, "search", "camp")]
    )
    assert [
        fuzzy_search(spark, input_dir, prefix_length=length).count()
        for length in (0, 1)
    ] == [1, 0]
    idf = math.log(4 / 3)
    assert_rows(
        bool_search(spark, input_dir, ["lamp"], ["brass"], (1, 9), {}),
        [("p", 1, 4 * idf)],
    )
    sum_hit, avg_hit = (
        function_score_search(
            spark, input_dir, ["lamp"], min_score=0, score_mode=mode, boost_mode=mode
        ).first()
        for mode in ("sum", "avg")
    )
    assert avg_hit.boost == pytest.approx(sum_hit.boost / 4)
    assert (sum_hit.score, avg_hit.score) == pytest.approx(
        (idf + sum_hit.boost, (idf + avg_hit.boost) / 2)
    )
