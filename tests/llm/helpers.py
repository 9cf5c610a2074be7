"""Small documents, invented for the tests, with a clashing extra column."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _salt string"


def documents(spark, texts, sources=None):
    """One row per text, ids from 0; a pair in ``texts`` gives the id as well."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        [(i, t, None, sources[k] if sources else "s", None, "x") for k, (i, t) in enumerate(rows)], SCHEMA)


def words(*numbers):
    return " ".join(f"w{n}" for n in numbers)
