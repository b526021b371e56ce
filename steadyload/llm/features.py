"""Dense features of texts, counted on arrays of bytes and hashed words.

A feature function takes a :class:`~steadyload.llm.arrays.Block` and returns
a matrix with a row per text. All are rates or bounded logarithms, so an empty
text has zeros and a very long one no outliers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from steadyload.llm.arrays import Block, fold_case, per_text, split_words, text_blocks, word_hashes

#: Common English insults and words of contempt.
INSULTS = """
    arrogant ass asshole bastard bitch brainless clown coward creep crap cretin damn degenerate
    disgusting dumb dumbass failure filth filthy fool freak garbage gross hate hateful hideous
    idiot idiotic idiots ignorant imbecile incompetent jerk kill lame liar loser losers lunatic
    moron moronic morons nasty parasite pathetic pig psycho repulsive retard rubbish scum scumbag
    shit sick slut stupid sucker thug trash traitor ugly useless vermin vile whore worthless wretch
""".split()

#: Words that address someone, in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch toi tu te ton vous votre usted tú ti".split()

#: Digits and signs that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

#: Words between an insult and an address that still count as near.
NEAR = 5

TOXICITY_FEATURES = [
    "log_words", "learned_rate", "learned_count", "insult_rate", "insult_count", "disguised_rate", "disguised_count", "insult_near_you",
    "second_person_rate", "capitals_rate", "shouted_rate", "exclamation_rate", "punctuation_rate", "symbol_rate", "mixed_word_rate",
]

QUALITY_FEATURES = [
    "log_words", "word_length", "word_length_spread", "repeated_next_rate", "distinct_rate", "capitals_rate", "shouted_rate",
    "digit_rate", "punctuation_rate", "symbol_rate", "exclamation_rate", "bar_rate", "sentence_end_rate", "line_rate", "non_ascii_rate",
]


def byte_class(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in characters])


def letters_only(block: Block) -> Block:
    """The block without ASCII punctuation, disguising characters put back to letters."""
    table = fold_case()
    for sign, letter in DISGUISES.items():
        table[ord(sign)] = ord(letter)
    dropped = byte_class("!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~")
    kept = ~dropped[block.data]
    places = np.concatenate([[0], np.cumsum(kept)])
    return Block(block.row, table[block.data[kept]], places[block.offsets])


def rates(block: Block) -> dict[str, np.ndarray]:
    """Shares of kinds of bytes among all bytes of each text."""
    size = np.maximum(np.diff(block.offsets), 1)
    kinds = {
        "capitals_rate": byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "digit_rate": byte_class("0123456789"),
        "punctuation_rate": byte_class(".,;:!?'\"()-"),
        "symbol_rate": byte_class("#$%&*+/<=>@\\^_`{|}~[]"),
        "exclamation_rate": byte_class("!"),
        "bar_rate": byte_class("|"),
        "line_rate": byte_class("\n"),
        "non_ascii_rate": np.arange(256) > 127,
    }
    return {name: per_text(kind[block.data], block.offsets) / size for name, kind in kinds.items()}


def shouted(block: Block, words) -> np.ndarray:
    """Per word, whether it has several capitals and no small letter."""
    capitals = np.concatenate([[0], np.cumsum(byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")[block.data])])
    small = np.concatenate([[0], np.cumsum(byte_class("abcdefghijklmnopqrstuvwxyz")[block.data])])
    return (capitals[words.ends] - capitals[words.starts] > 1) & (small[words.ends] == small[words.starts])


def distinct_words(block: Block) -> list[np.ndarray]:
    """Per text, the hashes of its distinct words without punctuation or disguise."""
    bare = split_words(letters_only(block))
    return [np.unique(bare.hashes[a:b]) for a, b in zip(bare.first[:-1], bare.first[1:])]


def toxicity_features(block: Block, learned: np.ndarray) -> np.ndarray:
    """Matrix of :data:`TOXICITY_FEATURES`; ``learned`` holds hashes of further toxic words."""
    words = split_words(block, fold_case())
    bare = split_words(letters_only(block))
    plain = split_words(block, fold_case(), ~(np.arange(256) > 127) & ~byte_class("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    count = np.maximum(np.diff(words.first), 1)
    bare_count = np.maximum(np.diff(bare.first), 1)
    insults = word_hashes(INSULTS)
    insult = np.isin(plain.hashes, insults)
    disguised = np.isin(bare.hashes, insults)
    second = np.isin(bare.hashes, word_hashes(SECOND_PERSON))
    seen = np.concatenate([[0], np.cumsum(second)])
    text = np.repeat(np.arange(block.size), np.diff(bare.first))
    low = np.maximum(np.arange(len(bare.hashes)) - NEAR, bare.first[:-1][text])
    high = np.minimum(np.arange(len(bare.hashes)) + NEAR + 1, bare.first[1:][text])
    near = disguised & (seen[high] > seen[low])
    symbols = np.concatenate([[0], np.cumsum(byte_class("0123456789@$*#%&")[block.data])])
    mixed = (symbols[words.ends] > symbols[words.starts]) & (symbols[words.ends] - symbols[words.starts] < words.ends - words.starts)
    kinds = rates(block)
    insult_count, disguised_count = per_text(insult, plain.first), per_text(disguised, bare.first)
    learned_count = per_text(np.isin(bare.hashes, learned), bare.first)
    columns = {
        "log_words": np.log1p(np.diff(words.first)),
        "learned_rate": learned_count / bare_count,
        "learned_count": np.log1p(learned_count),
        "insult_rate": insult_count / count,
        "insult_count": np.log1p(insult_count),
        "disguised_rate": disguised_count / bare_count,
        "disguised_count": np.log1p(disguised_count),
        "insult_near_you": per_text(near, bare.first) / bare_count,
        "second_person_rate": per_text(second, bare.first) / bare_count,
        "shouted_rate": per_text(shouted(block, words), words.first) / count,
        "mixed_word_rate": per_text(mixed, words.first) / count,
    } | kinds
    return np.column_stack([columns[name] for name in TOXICITY_FEATURES])


def quality_features(block: Block) -> np.ndarray:
    """Matrix of :data:`QUALITY_FEATURES`."""
    words = split_words(block, fold_case())
    counts = np.diff(words.first)
    count = np.maximum(counts, 1)
    length = (words.ends - words.starts).astype(np.float64)
    mean = per_text(length, words.first) / count
    spread = np.sqrt(np.maximum(per_text(length**2, words.first) / count - mean**2, 0))
    repeats = np.zeros(len(length), bool)
    repeats[1:] = words.hashes[1:] == words.hashes[:-1]
    repeats[words.first[:-1][counts > 0]] = False
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:])], float)
    sentence_end = byte_class(".!?")[block.data[words.ends - 1]] if len(length) else np.zeros(0)
    columns = {
        "log_words": np.log1p(counts),
        "word_length": np.log1p(mean),
        "word_length_spread": np.log1p(spread),
        "repeated_next_rate": per_text(repeats, words.first) / count,
        # A text's share of distinct words falls with its length; the power makes lengths comparable.
        "distinct_rate": distinct / count**0.8,
        "shouted_rate": per_text(shouted(block, words), words.first) / count,
        "sentence_end_rate": per_text(sentence_end, words.first) / count,
    } | rates(block)
    return np.column_stack([columns[name] for name in QUALITY_FEATURES])


def per_text_column(text: str, compute: Callable[[Block], np.ndarray], returns: str) -> Column:
    """``compute`` applied to a text column in Arrow batches; one value or row of values per text."""

    @F.arrow_udf(returns)
    def apply(texts):
        import pyarrow as pa

        found = [compute(block) for block in text_blocks(texts)]
        values = np.concatenate(found) if found else np.zeros(0)
        if values.ndim == 1:
            return pa.array(values, pa.float64())
        edges = pa.array(np.arange(0, values.size + 1, values.shape[1]), pa.int32())
        return pa.ListArray.from_arrays(edges, pa.array(values.ravel(), pa.float64()))

    return apply(F.col(text))
