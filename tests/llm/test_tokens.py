"""Token files, packing and piece spans against the tokenizer libraries, on odd texts."""

from __future__ import annotations

import os
import tempfile

import numpy as np

from mixweek.llm import packing, piece_spans, token_files, tokens


def library_ids(path: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_token_files_hold_what_the_library_encodes(spark, odd_texts, no_texts, tokenizers):
    path, name = tempfile.mkdtemp(prefix="mixweek-tokens-"), f"{tokenizers}/word_bpe_49k.json"
    token_files.write_token_files(odd_texts, f"{path}/all", name)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{path}/all").collect()}
    start = 0
    for row in odd_texts.orderBy("doc_id").collect():
        ids = [*library_ids(name, row.text), 1]
        got = found[row.doc_id]
        assert (got.start, got.n_tokens) == (start, len(ids))
        assert np.frombuffer(got.ids, "<u4").tolist() == ids
        start += len(ids)
    token_files.write_token_files(no_texts, f"{path}/none", name)
    assert token_files.read_token_files(spark, f"{path}/none").count() == 0


def test_shards_are_read_from_any_place():
    random = np.random.default_rng(3)
    parts = [np.append(random.choice([5, 6, 7, 8, 70_000], size, p=[.4, .3, .2, .09, .01]), 1).astype("<u4")
             for size in (0, 1, 4000, 900)]
    row = token_files.pack_shard(0, [4, None, 6, 7], [p.tobytes() for p in parts], 1)
    shard, ids = token_files.Shard(row), np.concatenate(parts)
    assert (shard.all_ids() == ids).all() and len(shard.symbols) < len(ids) / 2
    assert shard.doc_ids == [4, None, 6, 7]
    for start, stop in ((0, 1), (0, 5), (17, 1700), (4000, len(ids)), (len(ids) - 1, len(ids))):
        assert (shard.ids_between(start, stop) == ids[start:stop]).all()


def test_no_frequent_pair_is_left_and_every_rule_is_used():
    random = np.random.default_rng(8)
    phrase = random.integers(10, 900, 300)
    ids = np.concatenate([np.concatenate((phrase, random.integers(10, 60, 50), [1])) for _ in range(60)] + [[5] * 99])
    alphabet, rules, lengths, seq = token_files.compress(ids, 1)
    assert (alphabet[token_files.expand(seq, len(alphabet), rules)] == ids).all()
    end = list(alphabet).index(1)
    pairs, counts = np.unique(np.stack((seq[:-1], seq[1:]), 1), axis=0, return_counts=True)
    assert counts[(pairs != end).all(1)].max() < token_files.LEAST_COUNT
    used = set(seq.tolist()) | set(rules.ravel().tolist())
    assert used.issuperset(range(len(alphabet), len(alphabet) + len(rules))) and lengths.max() >= 300


def test_plain_words_skip_the_patterns_and_keep_the_library_s_ids(tokenizers):
    from tokenizers import Tokenizer
    path = f"{tokenizers}/word_bpe_49k.json"
    library, definition = Tokenizer.from_file(path), tokens.read_definition(path)
    merge = tokens.letter_merger(library, definition.content)
    for word in ("a", "weekly", "straße", "élèveÿ", "ñandú", "unseenwordwithmanyletters"):
        assert merge(word) == library.encode(word, add_special_tokens=False).ids
    text = "Weekly weekly.### straße,, don't a1b2 x_y?! \u0130stanbul e\u0301t\u00e9 \u00c9t\u00e9. ### ..."
    assert np.frombuffer(tokens.ChunkEncoder(definition).encode(text), "<u4").tolist() == library_ids(path, text)
    # Another splitting rule could treat plain words differently.
    assert tokens.letter_merger(library, definition.content.replace('"Removed"', '"Isolated"')) is None


def test_packing_keeps_every_token_within_every_limit(spark, odd_texts, no_texts, tokenizers):
    pieces = packing.cut_documents(odd_texts, f"{tokenizers}/byte_bpe_50k.tiktoken", longest=256)
    limits = packing.Limits(tokens=256, documents=3, attention=256 * 256)
    rows = packing.pack(pieces, limits).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        by_doc.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.piece == 0 or r.length == 256
    for row in odd_texts.collect():
        assert by_doc[row.doc_id] == [*library_ids(f"{tokenizers}/byte_bpe_50k.json", row.text), 2]
    for parts in by_sequence.values():
        parts.sort()
        assert len(parts) <= 3 and sum(n for _, n in parts) <= 256
        assert [at for at, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
    whole = packing.sequences(packing.pack(pieces, limits)).collect()
    assert sum(len(r.ids) for r in whole) == 4 * sum(map(len, by_doc.values()))
    assert packing.pack(packing.cut_documents(no_texts, f"{tokenizers}/byte_bpe_50k.tiktoken")).count() == 0


def test_pieces_lead_back_to_the_original_bytes(odd_texts, tokenizers):
    import sentencepiece
    model = f"{tokenizers}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = {r.doc_id: r.text or "" for r in odd_texts.collect()}
    for row in piece_spans.encode_with_spans(odd_texts, model).collect():
        text = texts[row.doc_id]
        assert row.ids == library.encode(text) and row.decoded == library.decode(row.ids)
        spans = list(zip(row.span_starts, row.span_ends))
        assert b"".join(text.encode()[a:b] for a, b in spans) == text.encode()


def test_normalising_by_a_compiled_map_matches_the_library(tokenizers):
    import sentencepiece
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        encoder = piece_spans.SpanEncoder(file.read())
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    settings = piece_spans.message_fields(rules.serialized_normalizer_spec())
    encoder.map, encoder.trim = piece_spans.CharacterMap(settings[piece_spans.CHARACTER_MAP][0]), True
    for text in ("ﬁ Ⅷ  Ａb\tc ", "  ｶﾞ x", "é  ﾊﾟ", "", "①½"):
        plain, places = rules.normalize(text, with_offsets=True)
        found, source = encoder.normalize(text)
        at = np.cumsum([0, *(len(c.encode()) for c in found)])
        assert found == plain
        assert [len(text.encode()[:source[k]].decode()) for k in at] == list(places)
