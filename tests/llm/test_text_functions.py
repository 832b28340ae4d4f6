"""Encoders, grammars, fingerprints, classifiers and personal-data patterns on made-up texts."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spendlens.llm.language import LanguageProfiles, with_language
from spendlens.llm.pair_grammar import MIN_COUNT, compress, expand, rule_lengths
from spendlens.llm.personal_data import personal_spans, with_personal_data
from spendlens.llm.prefix_fingerprints import PrefixHashes, edit_fingerprints, likeness
from spendlens.llm.quality import SubwordClassifier, fit_quality, is_held_out, with_quality
from spendlens.llm.repeated_lines import PerfectHash, line_keys, remove_lines
from spendlens.llm.token_encoder import WordEncoder
from spendlens.llm.token_files import VOCABULARY, decode, default_tokenizer, read_blocks, token_index, write_tokens


def test_token_files_give_back_every_document(spark, make_documents, texts, tmp_path):
    folder = str(tmp_path / "tokens")
    write_tokens(make_documents(texts), folder)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    expected, start = [], 0
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_index(spark, folder).collect())) == expected
    block = max(read_blocks(spark, folder).collect(), key=lambda row: len(row.doc_ids)).asDict()
    for place in (0, 3, len(block["doc_ids"]) - 1):  # one document without the others
        ids, _ = decode(block, place)
        assert ids.tolist()[:-1] == tokenizer.encode(texts[block["doc_ids"][place]] or "", add_special_tokens=False).ids


def test_encoder_cuts_only_where_tokens_end():
    encoder = WordEncoder(default_tokenizer())
    pick = random.Random(2)
    pieces = ["a", "B", " ", "  ", "\n", "\t", "é", "'s", ".", ",", "12", " ", "　", "\u0085", "日", "<|endoftext|>", "<|", "ll", "'ll", "\x1c", "×"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(0, 14))) for _ in range(3000)]
    ids, bounds = encoder.encode(pa.array(texts))
    expected = [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids[low:high].tolist() for low, high in zip(bounds[:-1], bounds[1:], strict=True)] == expected


@pytest.mark.parametrize("symbols, size", [(3, 5000), (50, 200_000), (2, 1), (2, 0)])
def test_grammar_round_trip(symbols, size):
    plain = np.random.default_rng(size).zipf(1.3, size).clip(0, symbols).astype(np.uint32)
    sequence, rules = compress(plain, symbols + 1, 5000)
    assert (expand(sequence, rules, rule_lengths(rules, symbols + 1), symbols + 1) == plain).all()
    assert len(sequence) < len(plain) / 1.5 or size < 10
    assert (sequence == 0).sum() == (plain == 0).sum()


def test_grammar_leaves_no_frequent_pair():
    runs = np.concatenate([np.full(501, 7), [0], np.full(90, 5), np.random.default_rng(4).integers(1, 12, 9000)])
    for sequence in (runs, np.random.default_rng(5).zipf(1.4, 50_000) % 3000 + 1):
        short, rules = compress(sequence, 5000, 1 << 16)
        assert (expand(short, rules, rule_lengths(rules, 5000), 5000) == sequence).all()
        pairs, counts = np.unique(np.stack([short[:-1], short[1:]]), axis=1, return_counts=True)
        plain = (pairs != 0).all(axis=0) & (pairs[0] != pairs[1])
        assert counts[plain].max(initial=0) < MIN_COUNT


def test_fingerprints_compare_edited_and_next_texts(make_documents, texts):
    rows = {row.doc_id: row for row in edit_fingerprints(make_documents(texts)).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(rows) == sorted(texts)
    for doc_id, following in zip(order, order[1:] + order[:1], strict=True):
        text, other = texts[doc_id] or "", texts[following] or ""
        edited = text[: len(text) - len(text) // 3] + other[: len(text) // 3]
        row = rows[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited)
        assert row.near_edited >= 0.6 or len(text) < 70
        assert row.near_next == likeness(row.fingerprint, rows[following].fingerprint)


def test_rows_without_id_follow_the_smallest_id(make_documents):
    texts = {None: "abc" * 30, 1: "def" * 30, 2: "ghi" * 30}
    rows = {row.doc_id: row for row in edit_fingerprints(make_documents(texts, str)).collect()}
    for doc_id, following in ((2, 1), (1, None), (None, 2)):
        edited = texts[doc_id][:60] + texts[following][:30]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_prefix_hashes_answer_spans_and_extensions():
    one, other = PrefixHashes("xxabcdefé日gh"), PrefixHashes("abcdefé日gX")
    assert one.common_extension(2, other, 0) == 9 and one.common_extension(0, other, 0) == 0
    assert one.same(3, other, 1, 4) and not one.same(3, other, 2, 4)
    assert likeness(PrefixHashes("").fingerprint(), PrefixHashes("").fingerprint()) == 1


def test_likeness_counts_equal_passages_between_edits():
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefgh", k=6)) for _ in range(600)]
    edited = [*words[:10], "new", *words[10:300], "other", *words[301:590], "last", *words[591:]]
    one, other = (PrefixHashes(" ".join(x)).fingerprint() for x in (words, edited))
    assert 0.7 < likeness(one, other) == likeness(other, one) < 1
    assert likeness(one, PrefixHashes(" ".join(reversed(words))).fingerprint()) < 0.1


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64))
    assert sorted(PerfectHash.build(keys).slots(keys).tolist()) == list(range(len(keys)))
    assert PerfectHash.build(keys[:0]).slots(keys[:3]).tolist() == [-1] * 3


def test_personal_spans_equal_the_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, text):
        digits = [int(x) for x in text if x.isdigit()]
        if kind == "ip":
            return all(int(x) <= 255 for x in text.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and sum(sum(divmod(x * (1 + place % 2), 10)) for place, x in enumerate(digits[::-1])) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    pick = random.Random(3)
    texts = ["".join(pick.choices("ab@.-1250 +()9%", k=pick.randint(1, 30))) for _ in range(5000)]
    texts += ["card 4111 1111 1111 1111", "a@b.c@d.e@f.g", "1.2.3.4.5.6.7.8"]  # made up
    for text in texts:
        expected = [(kind, *x.span()) for kind, pattern in patterns.items() for x in re.finditer(pattern, text) if valid(kind, x[0])]
        assert [x[:3] for x in personal_spans(text) if x[0] != "iban"] == expected


def test_bank_accounts_and_context(make_documents):
    # Made-up sentences around the published example account.
    texts = {1: "Transfer to account GB82 WEST 1234 5698 7654 32 now", 2: "GB83 WEST 1234 5698 7654 32", 3: None, 4: "release 1.2.3.4", 5: "version 1.2.3.4"}
    rows = {row.doc_id: row.personal for row in with_personal_data(make_documents(texts)).collect()}
    assert [(x.kind, x.start, x.end) for x in rows[1]] == [("iban", 20, 47)]
    assert rows[2] == rows[3] == []
    assert rows[4][0].score > rows[5][0].score


def test_quality_of_a_text_does_not_depend_on_its_neighbours():
    texts = ["hello", "hello", None, "hello again", "", "a", "b", "again again", "é"]
    model = SubwordClassifier(np.random.default_rng(2).normal(size=1 << 18), 0.1)
    alone = [model.scores(pa.array([text], pa.string()))[0] for text in texts]
    assert model.scores(pa.array(texts)) == pytest.approx(alone, abs=1e-12)
    assert model.scores(pa.array(texts[::-1])) == pytest.approx(alone[::-1], abs=1e-12)


def test_quality_and_language_on_held_out_rows(spark, make_documents):
    pick = random.Random(4)
    stems = {"en": ["the", "ing", "th", "er", "and"], "fr": ["eau", "que", "é", "ou", "les"]}
    texts, labels, languages = {}, [], {}
    for doc_id in range(600):
        language = "en" if doc_id % 2 else "fr"
        words = ["".join(pick.choices(stems[language], k=pick.randint(1, 3))) for _ in range(pick.randint(8, 60))]
        good = doc_id % 5 > 0
        texts[doc_id] = " ".join(words if good else [word.upper() + "!!" for word in words])
        labels.append((doc_id, int(good)))
        languages[doc_id] = language
    documents = make_documents(texts)
    model = fit_quality(documents, spark.createDataFrame(labels, "doc_id long, quality int"))
    held = with_quality(documents.where(is_held_out()), model).collect()
    assert len(held) > 80 and all((row.score >= 0.3) == bool(row.doc_id % 5) for row in held)
    profiles = LanguageProfiles.fit([texts[x] for x in range(300)], [languages[x] for x in range(300)])
    unusual = make_documents({x: texts[x] for x in range(300, 600)} | {900: None, 901: "12 34", 902: ""})
    rows = {row.doc_id: row.language for row in with_language(unusual, profiles).collect()}
    assert {rows[x].lang for x in (900, 901, 902)} == {"und"}
    assert sum(rows[x].lang == languages[x] for x in range(300, 600)) >= 297


def test_classifiers_without_examples():
    model = SubwordClassifier.fit(pa.array([], pa.string()), np.zeros(0, np.int64))
    assert model.scores(pa.array(["a", None])).tolist() == [0.5, 0.5]
    assert LanguageProfiles.fit([], []).guess("text") == ("und", 0.0)


def test_lines_are_removed_with_one_line_break():
    texts = ["a\nb\nc", "b", "", None, "\n\nb\n", "b\nb\nc", "é\nb", "a\n"]
    keys = line_keys(pa.array(["b", "a"]))[0].view("int64").tolist()
    found = remove_lines(pa.array(["left out", *texts])[1:], pa.array([[5], *[keys[:1]] * 5, None, keys[1:], keys[1:]])[1:])
    expected = [("a\nc", 3, 1), ("", 1, 1), ("", 1, 0), ("", 1, 0), ("\n\n", 4, 1), ("b\nb\nc", 3, 0), ("é\nb", 2, 0), ("", 2, 1)]
    assert [tuple(row.values()) for row in found.to_pylist()] == expected
