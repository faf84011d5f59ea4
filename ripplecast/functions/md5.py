"""Vectorized MD5 (RFC 1321) digest prefixes for short strings."""

import numpy as np
import pyarrow as pa

# Enough for three UTF-8 characters. Once padded, the message fits in a block's first four words.
MAX_BYTES = 12

_SINE_TABLE = (np.abs(np.sin(np.arange(1, 65))) * 2**32).astype(np.uint32)
# One entry per 16-step round: round function, first word index, word stride and rotation amounts.
_ROUNDS = [
    (lambda b, c, d: d ^ b & (c ^ d), 0, 1, (7, 12, 17, 22)),
    (lambda b, c, d: c ^ d & (b ^ c), 1, 5, (5, 9, 14, 20)),
    (lambda b, c, d: b ^ c ^ d, 5, 3, (4, 11, 16, 23)),
    (lambda b, c, d: c ^ (b | ~d), 0, 7, (6, 10, 15, 21)),
]
_INITIAL_STATE = np.uint32([0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476])
_LENGTH_WORD_INDEX = 14
_HASH_BATCH_SIZE = 1 << 14


def md5_prefixes(strings: pa.StringArray) -> np.ndarray:
    """Return the first two digest bytes, big-endian, for each string of up to ``MAX_BYTES``."""
    offsets = np.frombuffer(
        strings.buffers()[1], np.int32, len(strings) + 1, 4 * strings.offset
    )
    lengths = np.diff(offsets)
    padded = np.zeros((len(strings), MAX_BYTES + 4), np.uint8)
    content = np.frombuffer(strings.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = content
    padded[np.arange(len(strings)), lengths] = 0x80
    prefixes = np.empty(len(strings), np.uint16)
    for start in range(0, len(strings), _HASH_BATCH_SIZE):
        batch = slice(start, start + _HASH_BATCH_SIZE)
        words = dict(enumerate(padded[batch].view("<u4").T.copy()))
        prefixes[batch] = _compute_first_digest_word(
            {**words, _LENGTH_WORD_INDEX: 8 * lengths[batch].astype(np.uint32)}
        )
    return prefixes.byteswap()


def _compute_first_digest_word(words: dict[int, np.ndarray]) -> np.ndarray:
    """Run MD5 compression on one block per message. Words omitted from ``words`` default to 0."""
    a, b, c, d = _INITIAL_STATE.repeat(len(words[0])).reshape(4, -1)
    for step, sine in enumerate(_SINE_TABLE):
        round_fn, first_index, stride, rotations = _ROUNDS[step // 16]
        total = (
            a
            + round_fn(b, c, d)
            + (sine + words.get((first_index + stride * step) % 16, 0))
        )
        shift = rotations[step % 4]
        a, b, c, d = d, b + (total << shift | total >> (32 - shift)), b, c
    return a + _INITIAL_STATE[0]
