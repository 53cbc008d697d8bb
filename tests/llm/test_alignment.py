"""Tokenizer alignment against one that walks through both token lists byte by byte."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from parkwise.llm.tokenizer_pairs import Aligner, align_tokenizers, byte_tokens, read_tokenizers


@pytest.fixture(scope="module")
def vocabularies():
    return read_tokenizers(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def plain(vocabularies):
    """For a text: (A tokens, B tokens, groups as text, links), or None."""
    folder, known = os.environ["TOKENIZER_DIR"], Aligner(*vocabularies)
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def align(text):
        if not text:
            return None
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        data = (" " + text).encode()
        if b"".join(known.a_bytes[i] for i in a) != data or b"".join(known.b_bytes[i] for i in b) != data:
            return None
        groups, links, i, j = [], [], 0, 0
        while i < len(a):
            left, right = [a[i]], [b[j]]
            sizes = [len(known.a_bytes[a[i]]), len(known.b_bytes[b[j]])]
            while sizes[0] != sizes[1]:
                if sizes[0] < sizes[1]:
                    i += 1
                    left.append(a[i])
                    sizes[0] += len(known.a_bytes[a[i]])
                else:
                    j += 1
                    right.append(b[j])
                    sizes[1] += len(known.b_bytes[b[j]])
            i, j = i + 1, j + 1
            groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
            links.append((left[-1], right[-1]))
        return len(a), len(b), ";".join(groups), links

    return align


# Made-up texts with special names, bytes that B writes out, and a sign that B takes for a space.
ODD = ["<|endoftext|> </s><s> <0x41>", "字 ñandú\t😀\r\n\n  x ", "a▁b", " ", "\x00\x01", "it's 1,000.50!!", "a" * 3000]


@pytest.mark.parametrize("shared_pairs,shared_texts", [(500_000, 1000), (20, 5), (0, 1)])
def test_measures(spark, docs, rows, vocabularies, plain, shared_pairs, shared_texts):
    if shared_pairs:
        texts = [(r[0], r[1]) for r in rows]
    else:
        texts = [(i, text) for i, text in enumerate(ODD * 2)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    aligned = {text: plain(text) for _, text in texts}
    counts = Counter(link for _, text in texts if aligned[text] for link in aligned[text][3])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    expected = []
    for doc_id, text in texts:
        if aligned[text] is None:
            expected.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = aligned[text]
        expected.append((doc_id, n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(groups.encode()).hexdigest()))
    found = align_tokenizers(table, vocabularies, shared_pairs=shared_pairs, shared_texts=shared_texts)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_empty_table(no_docs, vocabularies):
    assert align_tokenizers(no_docs, vocabularies).count() == 0


def test_ids_out_of_order():
    vocabulary = {"model": {"vocab": {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4}, "merges": ["a b", "b c"]}, "added_tokens": []}
    with pytest.raises(ValueError, match="do not follow"):
        byte_tokens(vocabulary)
