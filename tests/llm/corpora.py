"""Builders for small test corpora. All words, texts and addresses in these tests are synthetic."""

import random

from pyspark.sql.functions import lit

from fundloom.operators.columns import create_literal_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi mu ha hi".split(),
    "bb": "str sch tz pf ör üb ck ng ew org olz ech".split(),
    "cc": "eau oi qué lle çon ier aux ée vre gne".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n ",
    "!!! 123 ---",
    "x",
    "漢字かな 😀 é  y\x00z",
    "a" * 70_000,
]

# Names that the operators use for their intermediate and output columns.
_CONFLICTING_COLUMNS = """
    row place node digest size sketch line version first rank piece order block results pattern host path day
    score kept n_tokens n_lines n_removed lang_pred component_id verdict offset quality statistics count
""".split()


def words(count, seed, lang="aa"):
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def make_text(word_count, seed, lang="aa"):
    return " ".join(words(word_count, seed, lang))


def replace_words(text, edits, seed):
    """Return the text with `edits` random word substitutions."""
    rng, tokens = random.Random(seed), text.split(" ")
    for word in words(edits, seed, "bb"):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def mistyped(text, edits, seed):
    """Return the text with synthetic typos: random single-character substitutions, deletions or insertions."""
    rng, chars = random.Random(seed), list(text)
    for index in rng.sample(range(len(text)), edits):
        letter = rng.choice("bcdefglo")
        chars[index] = rng.choice([letter, "", chars[index] + letter])
    return "".join(chars)


def documents(spark, rows):
    """Build a documents DataFrame from (id, text), (id, text, lang) or (id, text, lang, source) tuples."""
    return create_literal_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    ).repartition(3)


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("extra")
            for name in [*_CONFLICTING_COLUMNS, "a.b c"]
            if name not in df.columns
        }
    )


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}
