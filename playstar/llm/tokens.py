"""Token ids of whole texts from a byte-level BPE rank file."""

from __future__ import annotations

import base64

import numpy as np
import tiktoken

#: The split pattern of the rank file with possessive quantifiers: same pieces, less backtracking.
PATTERN = (r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"""
           r"""|\s++$|\s+(?!\S)|\s""")


class TokenEncoder:
    """Encodes texts; strings of special tokens are ordinary text.

    ``ranks_path`` names a file with a base64 piece and its id on each line.
    """

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.dtype = np.dtype("<u2" if max(ranks.values()) < (1 << 16) - 1 else "<u4")
        self._bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                      special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        return self._bpe.encode_to_numpy(text or "", disallowed_special=()).astype(self.dtype)
