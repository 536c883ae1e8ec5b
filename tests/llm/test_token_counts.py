import pytest
from tokenizers import Tokenizer

from snapline.llm.token_counts import Counter, count_tokens, default_tokenizer, single_tokens
from tests.llm.rows import docs, prose
from tests.llm.test_packing import ODD

MORE = ["I've don't 'll'll x's'", "(word) a,b;c:d word.", "word\n\nWord \n word", " ՘ a՘ ౜1", "<|endoftext|>", "a <|endoftext|> b<|endoftext", "é ß ñ1 ²a",
        "tab\tword\x0bword\x0cword", "A" * 70_000, " " * 5000 + "x", "emoji 👩‍👩‍👧 👍🏽", "a\x00b \x00", "_under_score_ 12,345.67"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def test_single_tokens_are_single(tokenizer):
    single = single_tokens(tokenizer)
    assert len(single) > 40_000 and {" the", "the", "'s", "\n"} <= set(single)
    assert all(len(tokenizer.encode(s, add_special_tokens=False).ids) == 1 for s in single[::97])


def test_counts_equal_the_tokenizers(spark, tokenizer):
    texts = ODD + MORE + [prose(200, i) for i in range(5)]
    counter = Counter(tokenizer, single_tokens(tokenizer))
    want = [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    assert counter.count(texts) == counter.count(texts) == want

    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, "no id"), (900, None), (901, "")]
    out = count_tokens(docs(spark, rows), default_tokenizer(), limit=50).collect()
    assert sorted(map(repr, out)) == sorted(repr(type(out[0])(**{
        "doc_id": i, "n_bytes": len((t or "").encode()), "n_tokens": n, "over_limit": n > 50}))
        for (i, t), n in ((r, len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows))


def test_no_documents(spark):
    assert count_tokens(docs(spark, []), default_tokenizer()).collect() == []
