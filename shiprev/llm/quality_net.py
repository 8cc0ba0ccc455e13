"""Quality of a text as judged by a small convolutional network over its bytes, in numpy.

A text is cut into overlapping chunks that cover all of it. Learned filters slide over the
bytes of each chunk, and each filter keeps its strongest response there: a chunk of varied
prose excites most filters, a monotonous one few. The mean and the maximum over the chunks,
with the text's length, go through a hidden layer into one probability.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from shiprev.llm.texts import with_text_columns

CHUNK, OVERLAP = 512, 32
#: Bytes under a filter, and bytes from one of its places to the next.
WIDTH, STEP = 8, 2
EMBEDDING, FILTERS, HIDDEN = 6, 32, 16
#: Labelled texts that the network learns from, at most.
SAMPLE = 3000
PASSES, BATCH, RATE = 8, 32, 0.01
SEED = 42

Weights = dict[str, np.ndarray]


def chunks(text: bytes) -> np.ndarray:
    """Overlapping pieces of ``CHUNK`` bytes; the last, or only, one is filled up with zeros."""
    step = CHUNK - OVERLAP
    n = 1 + max(0, -(-(len(text) - CHUNK) // step))
    padded = np.zeros((n - 1) * step + CHUNK, dtype=np.uint8)
    padded[: len(text)] = np.frombuffer(text, dtype=np.uint8)
    return np.lib.stride_tricks.as_strided(padded, (n, CHUNK), (step, 1))


def _windows(pieces: np.ndarray, w: Weights) -> np.ndarray:
    """What lies under the filters: (chunks, places, WIDTH * EMBEDDING)."""
    seen = w["bytes"][pieces].reshape(len(pieces), -1)
    places = (CHUNK - WIDTH) // STEP + 1
    shape = (len(pieces), places, WIDTH * EMBEDDING)
    return np.lib.stride_tricks.as_strided(seen, shape, (seen.strides[0], STEP * EMBEDDING * 4, 4))


def _strongest(pieces: np.ndarray, w: Weights) -> np.ndarray:
    """Each filter's strongest response in each chunk; few chunks at once, to stay in cache."""
    found = [
        (_windows(pieces[i : i + 16], w).reshape(-1, WIDTH * EMBEDDING) @ w["filters"]).reshape(
            len(pieces[i : i + 16]), -1, FILTERS
        ).max(axis=1)
        for i in range(0, len(pieces), 16)
    ]
    return np.tanh(np.concatenate(found) + w["filter_bias"])


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of all texts, where each text's begin, and the length of each on a log scale."""
    cut = [chunks(t) for t in texts]
    starts = np.cumsum([0, *map(len, cut[:-1])])
    lengths = np.log1p(np.array([min(len(t), CHUNK) for t in texts], dtype=np.float32)) / np.log(CHUNK)
    return np.concatenate(cut), starts, lengths.astype(np.float32)


def _head(pooled: np.ndarray, starts: np.ndarray, lengths: np.ndarray, w: Weights):
    counts = np.diff([*starts, len(pooled)])[:, None].astype(np.float32)
    mean = np.add.reduceat(pooled, starts) / counts
    most = np.maximum.reduceat(pooled, starts)
    inputs = np.concatenate([mean, most, lengths[:, None]], axis=1)
    hidden = np.tanh(inputs @ w["hidden"] + w["hidden_bias"])
    score = 1 / (1 + np.exp(-(hidden @ w["out"] + w["out_bias"])))
    return inputs, hidden, score[:, 0], counts, most


def predict(texts: list[bytes], w: Weights) -> np.ndarray:
    """The probability of good quality of each text."""
    if not texts:
        return np.zeros(0)
    pieces, starts, lengths = _joined(texts)
    return _head(_strongest(pieces, w), starts, lengths, w)[2].astype(np.float64)


def train(texts: list[bytes], labels: list[int], passes: int = PASSES) -> Weights:
    """Weights fitted to the labels by Adam on the log loss, the same for the same texts."""
    rng = np.random.default_rng(SEED)
    normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    w: Weights = {
        "bytes": normal(256, EMBEDDING, scale=0.5),
        "filters": normal(WIDTH * EMBEDDING, FILTERS, scale=0.2),
        "filter_bias": np.full(FILTERS, -1.0, dtype=np.float32),
        "hidden": normal(2 * FILTERS + 1, HIDDEN, scale=0.15),
        "hidden_bias": np.zeros(HIDDEN, dtype=np.float32),
        "out": normal(HIDDEN, 1, scale=0.3),
        "out_bias": np.zeros(1, dtype=np.float32),
    }
    m, v = ({k: np.zeros_like(x) for k, x in w.items()} for _ in range(2))
    y, step = np.array(labels, dtype=np.float32), 0
    steps = passes * -(-len(texts) // BATCH)
    for _ in range(passes):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            batch = order[at : at + BATCH]
            grads = _gradients([texts[i] for i in batch], y[batch], w)
            step += 1
            rate = RATE * (1 - step / (steps + 1))
            for k, g in grads.items():
                m[k] += 0.1 * (g - m[k])
                v[k] += 0.01 * (g * g - v[k])
                w[k] -= rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-6)
    return w


def _gradients(texts: list[bytes], y: np.ndarray, w: Weights) -> Weights:
    pieces, starts, lengths = _joined(texts)
    windows = _windows(pieces, w)
    places, pooled = [], []
    for i in range(0, len(pieces), 16):
        part = windows[i : i + 16]
        response = (part.reshape(-1, WIDTH * EMBEDDING) @ w["filters"]).reshape(len(part), -1, FILTERS)
        places.append(response.argmax(axis=1))
        pooled.append(response.max(axis=1))
    place, pooled = np.concatenate(places), np.tanh(np.concatenate(pooled) + w["filter_bias"])
    inputs, hidden, score, counts, most = _head(pooled, starts, lengths, w)

    d_out = ((score - y) / len(y))[:, None].astype(np.float32)
    d_hidden = d_out @ w["out"].T * (1 - hidden**2)
    d_inputs = d_hidden @ w["hidden"].T
    owner = np.repeat(np.arange(len(texts)), counts[:, 0].astype(int))
    d_pooled = (d_inputs[:, :FILTERS] / counts)[owner]
    strongest = (pooled == most[owner]).astype(np.float32)
    ties = np.add.reduceat(strongest, starts)
    d_pooled = d_pooled + (d_inputs[:, FILTERS : 2 * FILTERS] / ties)[owner] * strongest
    d_response = d_pooled * (1 - pooled**2)
    # Only the place of the strongest response passes a gradient on.
    under = windows[np.arange(len(pieces))[:, None], place]
    d_under = d_response[:, :, None] * w["filters"].T[None]
    at = place[:, :, None] * STEP + np.arange(WIDTH)
    read = pieces[np.arange(len(pieces))[:, None, None], at]
    d_bytes = np.zeros_like(w["bytes"])
    np.add.at(d_bytes, read.ravel(), d_under.reshape(-1, EMBEDDING))
    return {
        "bytes": d_bytes,
        "filters": np.einsum("cf,cfk->kf", d_response, under),
        "filter_bias": d_response.sum(axis=0),
        "hidden": inputs.T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "out": hidden.T @ d_out,
        "out_bias": d_out.sum(axis=0),
    }


def with_quality(docs: DataFrame, w: Weights, text: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` with ``quality``, the probability of good quality of each whole text.

    Null and empty texts are scored like any other. A column of that name is replaced,
    others are kept, and rows neither merged nor dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(w)

    def prepare():
        def compute(texts: list[bytes]):
            return [np.concatenate([[], *(predict(texts[i : i + 64], shared.value) for i in range(0, len(texts), 64))])]

        return compute

    return with_text_columns(docs, "quality double", prepare, text, keep_text)
