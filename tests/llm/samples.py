"""Small test corpora and naive reference implementations of the operators. All texts are synthetic."""

import random
import re
import string
import struct
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from ladlehouse.llm.tokenizing import get_vocabulary_path
from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"
LABELS = "doc_id long, quality int"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "count",
    "group",
    "kept",
    "score",
    "node",
    "words",
    "place",
    "digest",
    "found",
    "a.b",
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es or st ing".split(),
    "de": "sch ei ung keit ü ö ach pf tz ber ge lich zu äu ß".split(),
    "ru": "ст но ен то на ов ни ра во ко ый ть ще жи мя".split(),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "Two  Words\n",
    " leading and\x0btrailing\x0c ",
    "no break     wide　 spaces\x85 and\x1f controls\x00 here",
    "ÉCOLE École école İstanbul ΟΔΟΣ ǅ é ́x",
    "😀😀 漢字かな 𝒳 👩‍👩‍👧",
    "it's they'll 'S 12345 3.14 a\n\n\nb \n c\r\nd",
    "before\n\n\n<|endoftext|> after  <|startoftext|>",
    "### $$$ 123 <>",
    "same line\nsame line\nsame line \n\nsame line",
    "la " * 400,
    "x" * 20_000,
)


def generate_prose(seed, num_words=120, lang="en"):
    rng = random.Random(f"{seed}{lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for edit in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows with prose, every edge-case text, a very long text, a duplicate row, a duplicate id and null ids."""
    texts = [
        *(generate_prose(seed) for seed in range(25)),
        *EDGE_CASE_TEXTS,
        generate_prose("long", 60_000),
    ]
    rows = [
        (10 * n - 30, text, "en" if n % 9 else None, "web" if n % 7 else None)
        for n, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[1],
        (rows[2][0], generate_prose("other"), "en", "web"),
        (None, texts[3], "en", "web"),
        (None,) * 4,
    ]


def documents(spark, rows):
    """Build a multi-partition DataFrame from (id, text[, lang, source]) rows, adding columns with conflicting names."""
    df = make_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows],
    )
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    ).repartition(3)


def split_words(text, lower=True):
    normalized = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", normalized)


def shingles_of(text):
    words = split_words(text)
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def compute_reference_components(rows, threshold_pct):
    """Return each row's id, shingle count and connected component, using all-pairs Jaccard similarity."""
    shingle_sets = [shingles_of(row[1]) for row in rows]
    groups = [{index} for index in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if (
            overlap
            and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
            and groups[i] is not groups[j]
        ):
            groups[i] |= groups[j]
            for member in groups[j]:
                groups[member] = groups[i]
    member_ids = (
        [rows[member][0] for member in group if rows[member][0] is not None]
        for group in groups
    )
    return [
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, shingle_sets, member_ids, strict=True)
    ]


@cache
def _load_tokenizer(name):
    return Tokenizer.from_file(get_vocabulary_path(name))


def encode_with_reference_tokenizer(name, text):
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_uint32(ids):
    return struct.pack(f"<{len(ids)}I", *ids)
