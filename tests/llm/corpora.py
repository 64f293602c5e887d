"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

import random
import re
import string
from collections import defaultdict

from fareline.workspace import create_local_df
from tests.support import collect_records

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = """
    block bucket cell count digest group high hits host item key kept lines n n_words node position
    preceding rank repeats row score seed shard size slot spans start taken target weight words
""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator(random.Random):
    """Generates random text from a vocabulary large enough to avoid accidental n-gram overlap."""

    def words(self, count):
        letters = "aeioulmnrstéß"
        return [
            "".join(self.choices(letters, k=self.randint(3, 9))) for _ in range(count)
        ]

    def text(self, num_words):
        return " ".join(self.words(num_words))

    def prose(self, num_lines):
        return "\n".join(
            f"{self.text(self.randint(8, 40)).capitalize()}." for _ in range(num_lines)
        )

    def edited(self, words, num_edits, edit_types=("replace", "insert", "delete")):
        words = list(words)
        for _ in range(num_edits):
            index = self.randrange(len(words))
            edit_type = self.choice(edit_types)
            words[index : index + (edit_type != "insert")] = self.words(
                edit_type != "delete"
            )
        return words


def make_documents_df(spark, texts, sources=None):
    """Build a documents DataFrame from a list of texts (IDs start at 0) or a dict keyed by ID."""
    texts = texts if isinstance(texts, dict) else dict(enumerate(texts))
    sources = sources or ["web"] * len(texts)
    rows = [(*item, "xx", source, 0) for item, source in zip(texts.items(), sources)]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA)


def index_by_doc_id(df):
    records = collect_records(df)
    assert len({row["doc_id"] for row in records}) == len(records)
    return {row.pop("doc_id"): row for row in records}


def make_edge_case_rows():
    """Build rows with unique IDs and null, blank, short, long, duplicate and special-character text."""
    generator = TextGenerator(1)
    plain_text = generator.prose(6)
    long_text = generator.prose(2500)
    texts = [
        *(
            None,
            None,
            "",
            "",
            " \t\r\n\x0b\x0c",
            "\n\n",
            "One",
            "one",
            "one two three four",
        ),
        *(
            plain_text,
            plain_text,
            plain_text.upper(),
            plain_text.replace("\n", "\r\n"),
            f"{plain_text}\n{plain_text}",
        ),
        *(
            long_text,
            f"{generator.prose(3)}\n{long_text[20_000:]}",
            "x" * 200_000,
            "la " * 9000,
            "la " * 70,
        ),
        "no break line\x85next \x00 \x1c 😀 İß ÉCOLE école #1 *2 $3 %4 &5 |6 <7 >8",
        *(f"{generator.prose(4)}\n Follow US \t\n\nfollow us" for _ in range(12)),
    ]
    doc_ids = [-(2**63), 2**63 - 1, *range(-3, len(texts) - 5)]
    sources = [None, "", "b", "B", "é", "😀", "￿"]
    return [
        (doc_id, text, None, sources[index % len(sources)], None)
        for index, (doc_id, text) in enumerate(zip(doc_ids, texts))
    ]


def get_shingles(text, shingle_size=5):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def connected_components(nodes, edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    root_by_node = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in root_by_node:
                root_by_node[node] = root
                stack += neighbours[node]
    return root_by_node


def near_duplicate_roots(texts):
    """Map each document to the smallest ID in its cluster, using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (left_id, right_id)
        for left_id, a in shingle_sets.items()
        for right_id, b in shingle_sets.items()
        if left_id < right_id
        and a
        and 100 * len(a & b) >= 75 * (len(a) + len(b) - len(a & b))
    ]
    return connected_components(shingle_sets, edges)
