"""Column helpers and provider specs on small hand-made values."""

from __future__ import annotations

import datetime as dt

import pytest

from conflux.functions.columns import canonical_uuid, json_text, normalize_status
from conflux.operators.contracts import fit_to_length
from conflux.operators.reports import month_filter
from conflux.providers import ADYEN, ProviderSpec


def test_spec_round_trips_through_plain_data():
    assert ProviderSpec.from_dict(ADYEN.to_dict()) == ADYEN
    broken = ADYEN.to_dict()
    del broken["columns"]["amount"]
    with pytest.raises(ValueError):
        ProviderSpec.from_dict(broken)
    with pytest.raises(ValueError):
        ProviderSpec.from_dict({**ADYEN.to_dict(), "unmapped_status": "upper"})


def test_currency_cut_and_uuid_canonical_form(spark):
    rows = spark.createDataFrame([("EUR  ",), ("usd",), ("USD X",), ("",), (None,)], "c string")
    got = [r[0] for r in rows.select(fit_to_length("c", 3)).collect()]
    assert got == ["EUR", "usd", "USD X", "", None]
    ids = spark.createDataFrame([("61C112B495FC49BAA99BFFFF00000001",), ("not-a-uuid",)], "u string")
    assert [r[0] for r in ids.select(canonical_uuid("u")).collect()] == [
        "61c112b4-95fc-49ba-a99b-ffff00000001",
        "not-a-uuid",
    ]


@pytest.mark.parametrize(
    ("document", "text"),
    [
        # Made-up documents.
        ('{"k": 1.50}', "1.50"), ('{"k":1e3, "a": 2.0}', "1e3"), ('{"k": -0.10}', "-0.10"), ('{"k": -0}', "-0"), ('{"k": 12}', "12"),
        ('{"k": 12345678901234567890.10}', "12345678901234567890.10"), ('{"k": 1.0, "k": 2.50}', "2.50"), ('{"a": {"k": 3.0}, "k": 4.0}', "4.0"),
        ('{"a": {"k": 3.0}}', None), ('{"k": "1.50"}', "1.50"), ('{"a": "x \\" 1.5", "k": "say \\"2.50\\" 7"}', 'say "2.50" 7'),
        ('{"k": {"a": 1.50, "b": ["2e1", 2e1]}}', '{"a":1.50,"b":["2e1",2e1]}'), ('{"a": 1.5, "k": null}', None), ("[1.50]", None), ("1.50", None), (None, None),
        ('{"a": "' + '\\n' * 50_000 + '", "k": 1.50}', "1.50"), ('{"a": [' + '"1.5 x", ' * 20_000 + '"y"], "k": 1.50}', "1.50"),
    ],
)
def test_json_values_come_back_as_written(spark, document, text):
    assert spark.createDataFrame([(document,)], "j string").select(json_text("j", "k")).first()[0] == text


def test_status_mapping_keeps_or_lowercases_other_words(spark):
    words = spark.createDataFrame([("Authorised",), ("AUTHORISED",), (None,)], "s string")
    kept = [r[0] for r in words.select(normalize_status("s", ADYEN.status_map, "keep")).collect()]
    lowered = [r[0] for r in words.select(normalize_status("s", ADYEN.status_map, "lower")).collect()]
    assert kept == ["completed", "AUTHORISED", None]
    assert lowered == ["completed", "authorised", None]


def test_month_filter_spans_a_year_boundary(spark):
    months = spark.createDataFrame([(2024, 11), (2024, 12), (2025, 1), (2025, 2), (None, None)], "year int, month int")
    kept = months.where(month_filter(dt.datetime(2024, 12, 15), dt.datetime(2025, 1, 10))).collect()
    assert sorted((r.year, r.month) for r in kept) == [(2024, 12), (2025, 1)]
    assert months.where(month_filter(dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 1))).count() == 1


def test_bucketed_top_k_equals_brute_force_under_ties(spark):
    import random

    from conflux.operators.reports import top_merchants_by_processor

    # Made-up volumes with many tied counts across two processors.
    rng = random.Random(7)
    rows = [
        (f"p{p}", f"m{m:03d}", rng.choice([1, 2, 3]), rng.randint(0, 50), 0, None, None)
        for p in range(2) for m in range(120) for _ in range(rng.randint(1, 2))
    ]
    volumes = spark.createDataFrame(
        rows, "processor_id string, merchant_id string, rows long, amount_sum long, amount_count long, "
              "first_created_at timestamp_ntz, last_created_at timestamp_ntz",
    )
    totals: dict[tuple[str, str], list[int]] = {}
    for p, m, n, a, *_ in rows:
        t = totals.setdefault((p, m), [0, 0])
        t[0] += n
        t[1] += a
    want = []
    for p in ("p0", "p1"):
        ranked = sorted(((-v[0], m, v) for (q, m), v in totals.items() if q == p))[:10]
        want += [(p, i + 1, m, v[0], v[1]) for i, (_, m, v) in enumerate(ranked)]
    for buckets in (1, 3, 64):
        got = [tuple(r) for r in top_merchants_by_processor(volumes, 10, buckets).collect()]
        assert sorted(got) == sorted(want), buckets
