"""Small test corpora. All words, names and numbers are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
COLUMN_NAME_COLLISIONS = (
    "key node row spans score count word term order variant training Revealing".split()
)


def table(spark, rows, schema_ddl):
    """Create a DataFrame from `rows` with at most three partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def documents(spark, texts):
    """Create a documents DataFrame with extra columns to test for name collisions.

    Accepts ``(doc_id, text)`` tuples or plain texts, which use their index as ``doc_id``.
    """
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(texts)
    ]
    extra_columns = {name: lit(name) for name in COLUMN_NAME_COLLISIONS}
    return table(spark, rows, "doc_id long, text string").withColumns(extra_columns)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def to_sorted_tuples(rows):
    """Convert rows to tuples and sort them with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)


class TextGenerator(random.Random):
    """Generates synthetic text with Zipfian word frequencies."""

    def __init__(self, seed, syllables="ka ro mi tu sel dan or e pli zé"):
        super().__init__(seed)
        parts = syllables.split()
        self.vocabulary = [
            "".join(self.choices(parts, k=self.randint(1, 4))) for _ in range(2000)
        ]
        self.weights = [1 / rank for rank in range(5, 2005)]

    def words(self, num_words):
        return self.choices(self.vocabulary, self.weights, k=num_words)

    def text(self, num_words):
        return " ".join(self.words(num_words))

    def prose(self, num_sentences):
        return " ".join(
            f"{self.text(self.randint(4, 14)).capitalize()}."
            for _ in range(num_sentences)
        )

    def edited(self, text, num_edits):
        """Return `text` with words replaced, inserted or deleted at random positions."""
        words = text.split()
        for _ in range(num_edits):
            index = self.randrange(len(words) + 1)
            num_removed, num_added = self.choice([(1, 1), (0, 1), (1, 0)])
            words[index : index + num_removed] = self.words(num_added)
        return " ".join(words)
