"""Small test corpora. All text is synthetic."""

from random import Random

from pyspark.sql.functions import col, lit

from payloom.sources.tables import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "Ünï çödé 🐕 漢字\N{NO-BREAK SPACE}x\x00y\x1cz",
    "a a a a a a a a a a a a",
    "#* $%&\n|<>\n|<>\n\n\n12 34",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "score count label row key group kept spans start value content bucket before _salt a.b".split()


class TextGenerator:
    """Generate random text from a synthetic vocabulary with Zipf-like word frequencies."""

    def __init__(self, seed, syllables="ka lo mi nu pe ra si to vu ze an el"):
        self.random = Random(seed)
        syllable_list = syllables.split()
        self.vocabulary = [
            "".join(
                self.random.choices(syllable_list, k=1 + min(rank.bit_length() // 3, 3))
            )
            for rank in range(4000)
        ]
        self.weights = [1 / (rank + 3) for rank in range(len(self.vocabulary))]

    def words(self, num_words):
        return self.random.choices(self.vocabulary, self.weights, k=num_words)

    def text(self, num_words):
        separators = self.random.choices(
            [" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words
        )
        return (
            "".join(map(str.__add__, self.words(num_words), separators))
            .strip()
            .capitalize()
        )

    def edited(self, text, num_edits):
        """Return the text with ``num_edits`` words replaced at random."""
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = self.random.choice(self.vocabulary)
        return " ".join(words)


def make_documents(spark, texts, langs=None, sources=None):
    """Create a three-partition documents DataFrame from an id-to-text dict or a list of texts."""
    texts = texts if isinstance(texts, dict) else dict(enumerate(texts))
    langs, sources = langs or {}, sources or {}
    rows = [
        (doc_id, text, langs.get(doc_id), sources.get(doc_id), len(text or "") or None)
        for doc_id, text in texts.items()
    ]
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def with_edge_cases(docs_df):
    """Add duplicate rows, a row with a null id and columns with conflicting names."""
    null_id_df = create_small_df(
        docs_df.sparkSession, [(None, "no id here", None, None, None)], DOCUMENTS_SCHEMA
    )
    combined_df = docs_df.union(docs_df.where(col("doc_id") % 3 == 0)).union(null_id_df)
    return combined_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    )


def index_by_id(df):
    """Collect the rows into a dict from the first column, which must be unique, to the rest."""
    rows = df.collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
