"""The five stages over odd rows and clashing column names, and one after the other."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from decklens.llm import credentials
from decklens.sources.tables import read_table

CLASHES = ("_id", "_hash", "_kept", "_text_hash", "part", "whole", "size", "target", "score", "lang_pred", "spans", "text_hash", "place", "band")


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_a_stage_keeps_columns_of_any_name(spark, odd_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = read_table(spark, odd_dir, "documents").withColumns({c: F.lit(f"own {c}") for c in CLASHES})
    out = stage(spark, docs, odd_dir)
    assert out.columns[: len(docs.columns)] == docs.columns
    rows = out.select(*(f"`{c}`" for c in CLASHES)).distinct().collect()
    assert [tuple(r) for r in rows] == [tuple(f"own {c}" for c in CLASHES)]
    assert stage(spark, docs.limit(0), odd_dir).count() == 0


def test_the_whole_pipeline_on_odd_rows(spark, odd_dir):
    docs, out = read_table(spark, odd_dir, "documents"), corpus_pipeline.run(spark, odd_dir)
    assert out.columns == [*docs.columns, "copies"]
    left = out.toPandas()
    assert 0.4 * docs.count() < len(left) < docs.count() and left["copies"].isin([1, 2]).all() and left["text"].str.contains(r"\w").all()
    assert not left["text"].str.contains("AKIA[A-Z0-9]{14}").any()


def test_a_format_survives_placeholders_and_spares_harmless_strings():
    """Made-up keys, a few placeholders among them, and ordinary strings with letters and digits."""
    import random

    rng = random.Random(5)
    key = lambda: "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789") for _ in range(24))
    ordinary = [f"{rng.choice(['covid', 'chapter', 'version', 'route', 'article'])}-{rng.randrange(100)}-{rng.choice(['vaccine', 'summary', 'notes'])}"
                for _ in range(200)]
    for _ in range(5):
        formats = credentials.infer_formats({"assign": [key() if i % 50 else "changeme12345" for i in range(300)], "format": ordinary + [key() for _ in range(20)]})
        assert sum(formats.fits(key()) for _ in range(50)) > 35
        assert not any(map(formats.fits, ["covid-19-vaccine", "en.wikipedia.org/wiki/Apollo_11", "chapter-12-summary", "2024-01-02T10:00", "python3.13-docs"]))
