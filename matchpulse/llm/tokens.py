"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken

#: The vocabulary's rule for cutting text before merges apply.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def vocabulary(path: str) -> str:
    """The file's content, to be sent to the executors, who may not see the path."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    return json.dumps({"vocab": content["model"]["vocab"],
                       "added": {t["content"]: t["id"] for t in content.get("added_tokens") or ()}})


class Encoder:
    """Ids of a tokenizer file's byte-level BPE model, built once in each Python worker.

    Merging by the ranks in the vocabulary gives the same ids as the file's own merge list, several times faster.
    The file's added tokens, such as an end-of-text marker, are one id each wherever a text contains them.
    """

    def __init__(self, content: str):
        self.content, self.model = content, None

    def __getstate__(self):
        return {"content": self.content, "model": None}

    def __call__(self, text: str | None) -> np.ndarray:
        if self.model is None:
            # The file writes each byte as one character: printable ones as they are, the others from 256 on.
            plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
            other = [b for b in range(256) if b not in plain]
            byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
            content = json.loads(self.content)
            vocab, added = content["vocab"], content["added"]
            ranks = {bytes(byte[c] for c in t): i for t, i in vocab.items() if all(c in byte for c in t) and t not in added}
            self.model = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        return np.array(self.model.encode(text or "", allowed_special="all"), dtype="<u4")
