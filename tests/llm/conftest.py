import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, component_id string, size string, shard string"


@pytest.fixture
def documents(spark):
    """Builds documents from (id, text) or (id, text, source), with columns whose names operators use themselves."""
    def build(*rows):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else "web", None, "x", "y", "z") for r in rows]
        return spark.createDataFrame(full, DOCUMENT)
    return build


#: Null, empty and blank texts, repeated rows, letters outside ASCII and a very long text.
ODD = [(1, None), (2, ""), (3, "  \n"), (4, "one two"), (5, "one two"), (5, "one two"), (6, "Ünïcode – 漢字 🙂 ÇA"), (7, "long word " * 20_000)]
