"""Physical plans keep the properties the jobs rely on at scale: pushed filters, pruned scans,
map-side combining, local top-k and no Python in the hot path."""

import contextlib
import io

import pytest

from sluice.plans import lookup, messages, text
from tests.oracle import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_lookup_state_pushes_its_instant_to_the_scan(spark, base):
    p = plan(lookup.lookup_enrich_batch(spark, base))
    assert "LessThanOrEqual(changed_at," in p
    assert "Python" not in p


def test_aligned_lookup_windows_only_reduced_pairs(spark, base):
    p = plan(lookup.window_aligned_lookup_batch(spark, base))
    # the as-of window's input is the distinct (key, instant) pairs, combined map-side
    assert p.count("HashAggregate") >= 2 and "Window" in p


def test_word_counts_combine_map_side_and_prune_columns(spark, base):
    p = plan(text.word_count_text(spark, base))
    assert "partial_count" in p
    assert "ReadSchema: struct<line:string>" in p


def test_top_keys_keep_a_local_top_k_before_the_shuffle(spark, base):
    p = plan(messages.top_payloads_per_day(spark, base))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_station_documents_are_parsed_once(spark, base):
    from sluice.operators import stations as station_ops
    from sluice.sources.tables import read_table

    p = plan(station_ops.flatten(read_table(spark, base, "station_feed")))
    filters = [block for block in p.split("\n(") if block.split("\n", 1)[0].split(") ")[-1].startswith("Filter")]
    assert filters and not any("parseJson" in block for block in filters)
