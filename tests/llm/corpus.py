"""Small synthetic corpora for the tests."""

import random
from itertools import count, cycle

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

SYLLABLES = {
    "aa": "the ing and er on wh ly ou st".split(),
    "bb": "sch ein ung ber ä keit pf zu ö".split(),
    "cc": "ción ado ll que ñ os ar rr í".split(),
    "dd": "ов на ст пр ий же ко ли ть".split(),
}

# Names that collide with the operators' intermediate and output columns, plus one needing quoting.
CONFLICTING_COLUMNS = (
    "row size ticket section position epoch kept node word bits hashed found score lang_pred "
    "text_sha256 serial count target weight length ids spans digest component prediction a.b`c"
).split()


def generate_text(seed, num_words, lang="aa"):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 9 + [", ", ".\n"]) for word in words
    ).strip()


def mutate_text(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def documents(spark, rows, clashing=False):
    """Create a DataFrame from (doc_id, text, lang, source) rows; lang and source are optional."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "12 34 !!",
    "one",
    "It's  two\u00a0 words,\r\n\n  and\u2003 more ... ",
    "nul\x00byte e\u0301 \u0301 İstanbul ΟΔΟΣ. ǅ 👩\u200d👩\u200d👧 漢字、かな",
    "before  <|endoftext|> after<|endoftext|>.",
    "z" * 3000,
    generate_text(0, 60_000),
]

# All edge-case texts, then a duplicate row, one ID with two texts, null IDs and int64 boundary IDs.
EDGE_CASE_ROWS = [
    *zip(count(100), EDGE_CASE_TEXTS, cycle(["aa", None]), cycle(["s", None, ""])),
    *[(7, generate_text(1, 40), "aa", "s")] * 2,
    (8, generate_text(2, 40), "aa", "s"),
    (8, generate_text(3, 40, "bb"), "bb", "t"),
    (None, generate_text(4, 40), "aa", "t"),
    (None, None, None, None),
    (2**63 - 1, generate_text(5, 30, "bb"), "bb", "t"),
    (-(2**63), generate_text(6, 30, "bb"), "bb", "t"),
]
