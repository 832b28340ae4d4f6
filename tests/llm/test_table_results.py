"""What the jobs over a folder of tables return, column by column, against plain Python."""

import re
import zlib
from hashlib import sha256

import pytest

from spendlens.llm.benchmark_overlap import contaminated_documents
from spendlens.llm.language import document_languages
from spendlens.llm.personal_data import personal_data_in_documents
from spendlens.llm.quality import document_quality
from spendlens.llm.repeated_lines import documents_without_repeated_lines, without_repeated_lines

# Made up for the test: no address, card or number below belongs to anyone.
PERSONAL = [
    "write to a.b@mail.example.org or x@y, not @z.de", "x" * 3000 + "@a.b", "host 10.0.255.1 and 10.0.256.1, 1.2.3", "0" * 5000 + ".1.2.3",
    "9" * 5000 + ".1.2.3", "card 4111 1111 1111 1111, 4111-1111-1111-1112; 1234567890123456789012", "call +49 (30) 1234-567 or +1 23",
    "é日 +44 20 7946 0958 then 192.168.0.1.5.6.7.8", "", None, "+" + "1 " * 4000, "1 " * 8000, "@" * 500 + "a.b@c.d.e",
]


def base_spans(text):
    digits = lambda x: re.sub("[^0-9]", "", x)

    def luhn(x):
        turned = [int(c) * (1 + place % 2) for place, c in enumerate(reversed(digits(x)))]
        return sum(c - 9 * (c > 9) for c in turned) % 10 == 0

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and luhn(x)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, valid in kinds for m in re.finditer(pattern, text or "") if valid(m[0])]


@pytest.fixture
def folder(spark, make_documents, texts, tmp_path):
    found = texts | dict(enumerate(PERSONAL, 400))
    make_documents(found).write.parquet(str(tmp_path / "documents.parquet"))
    items = [("b", " ".join(texts[3].split()[2:20])), ("a", " ".join(texts[3].split()[8:30])), (None, "one"), ("c", "never seen words")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(x, x % 2) for x in range(130)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path), found


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_personal_data(spark, folder):
    rows = {row.doc_id: row for row in personal_data_in_documents(spark, folder[0]).collect()}
    for doc_id, text in folder[1].items():
        spans, row = base_spans(text), rows[doc_id]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(x[0] == kind for x in spans) for kind in ("email", "ip", "card", "phone")]
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == digest(listed) and row.spans.startswith(listed)
    assert rows[403].n_ip == 1 and rows[404].n_ip == 0


def test_items_found_in_documents(spark, folder):
    rows = {row.doc_id: row for row in contaminated_documents(spark, folder[0]).collect()}
    assert (rows[3].n_items, rows[3].items_sha256, rows[3].contaminated) == (2, digest("a,b"), True)
    assert (rows[203].n_words, rows[203].n_hit, rows[203].n_items, rows[203].items_sha256) == (1, 1, 0, digest(""))


def test_remaining_lines(spark, folder):
    kept = {row.doc_id: row.text for row in without_repeated_lines(spark.read.parquet(f"{folder[0]}/documents.parquet")).collect()}
    for row in documents_without_repeated_lines(spark, folder[0]).collect():
        assert row.kept_sha256 == digest(kept[row.doc_id])
        assert row.n_lines - row.n_dropped == (kept[row.doc_id].count("\n") + 1 if row.n_lines > row.n_dropped else 0)


def test_lines_of_rows_without_id(make_documents):
    shared, unnamed = "a line that several documents hold", "a line that only rows without an id hold"
    rows = make_documents({None: f"{shared}\n{unnamed}\nfirst"}, str).union(make_documents({None: f"{shared}\n{unnamed}\nsecond"}, str))
    rows = rows.union(make_documents({None: unnamed}, str)).union(make_documents({-4: shared, 3: f"x\n{shared}"}))
    found = {(row.doc_id, row.text) for row in without_repeated_lines(rows).collect()}
    assert found == {(None, f"{unnamed}\nfirst"), (None, f"{unnamed}\nsecond"), (None, unnamed), (-4, ""), (3, f"x\n{shared}")}


def test_held_out_rows_and_predictions(spark, folder):
    remainder = lambda row, parts: zlib.crc32(str(row.doc_id).encode()) % parts
    for row in document_quality(spark, folder[0]).collect():
        assert row.held_out == (remainder(row, 5) == 0) and row.predicted == (row.score >= 0.3)
    for row in document_languages(spark, folder[0]).collect():
        assert row.held_out == (remainder(row, 4) == 2)
        assert row.lang_pred == ("en" if any(x.isalpha() for x in folder[1][row.doc_id] or "") else "und")
