"""Naive reference implementations of algorithms that cannot be expressed in SQL."""

from collections import defaultdict
from datetime import timedelta

import numpy as np

from lanetally.models.lstm import LstmCheckpoint


def compute_lstm_errors(checkpoint: LstmCheckpoint, windows) -> np.ndarray:
    """Compute each window's reconstruction error using the standard LSTM equations in double precision."""
    tensors = {
        name: tensor.astype(float) for name, tensor in checkpoint.tensors.items()
    }
    windows = np.array(windows, dtype=float)
    inputs = list(windows.T[:, :, None])
    for layer in range(checkpoint.num_layers):
        param_names = ("weight_ih", "weight_hh", "bias_ih", "bias_hh")
        w_ih, w_hh, b_ih, b_hh = (
            tensors[f"lstm.{param_name}_l{layer}"] for param_name in param_names
        )
        h = c = np.zeros((len(windows), checkpoint.hidden_size))
        for step, x in enumerate(inputs):
            i, f, g, o = np.split(x @ w_ih.T + b_ih + h @ w_hh.T + b_hh, 4, axis=1)
            c = c / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
            inputs[step] = h = np.tanh(c) / (1 + np.exp(-o))
    reconstructed = np.hstack(
        [h @ tensors["fc.weight"].T + tensors["fc.bias"] for h in inputs]
    )
    return ((reconstructed - windows) ** 2).mean(axis=1)


def compute_lstm_scores(
    checkpoint: LstmCheckpoint, rows: list[dict], group_by: str, ranges=None
) -> dict[int, float]:
    """Score each row that ends a window, keyed by id. ``ranges`` overrides each group's min-max scaling bounds."""
    groups = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (row["start_time"] is None, row["start_time"] or 0, row["id"]),
    ):
        groups[row[group_by]].append(row)
    scores, seq_len = {}, checkpoint.seq_len
    for group, group_rows in groups.items():
        if group is not None and len(group_rows) >= seq_len:
            counts = [row["vehicle_count"] or 0 for row in group_rows]
            low, high = ranges[group] if ranges else (min(counts), max(counts))
            scaled = [
                (count - low) / (high - low) if high > low else 0 for count in counts
            ]
            errors = compute_lstm_errors(
                checkpoint,
                [
                    scaled[end - seq_len : end]
                    for end in range(seq_len, len(scaled) + 1)
                ],
            )
            scores.update(zip((row["id"] for row in group_rows[seq_len - 1 :]), errors))
    return scores


def compute_transformer_forecasts(model: dict, history: np.ndarray) -> np.ndarray:
    """All quantile levels of a row of ``transformer_models``, patch by patch and head by head."""
    w = {
        tensor["tensor_name"]: np.reshape(tensor["weights"], tensor["shape"])
        for tensor in model["state_dict"]
    }
    if history.std() == 0:
        return np.full(len(model["quantile_levels"]), history.mean())

    def rms_norm(state):
        return state / np.sqrt(np.mean(state * state) + 1e-6)

    patches = np.arcsinh((history - history.mean()) / history.std()).reshape(
        -1, model["patch_size"]
    )
    states = [
        w["embed.weight"] @ p + w["embed.bias"] + w["position"][position]
        for position, p in enumerate(patches[::-1])
    ]
    for prefix in (f"layer{layer_idx}." for layer_idx in range(model["num_layers"])):
        queries, keys, values = (
            [
                np.split(
                    w[prefix + name] @ (rms_norm(state) * w[prefix + "norm1"]),
                    model["num_heads"],
                )
                for state in states
            ]
            for name in ("query", "key", "value")
        )
        for patch_idx, patch_queries in enumerate(queries):
            head_outputs = []
            for head, query in enumerate(patch_queries):
                attention_weights = np.exp(
                    [query @ key[head] / np.sqrt(len(query)) for key in keys]
                )
                head_outputs.append(
                    np.average(
                        [value[head] for value in values],
                        axis=0,
                        weights=attention_weights,
                    )
                )
            state = states[patch_idx] + w[prefix + "output"] @ np.concatenate(
                head_outputs
            )
            ffn_hidden = np.maximum(
                0, w[prefix + "up"] @ (rms_norm(state) * w[prefix + "norm2"])
            )
            states[patch_idx] = state + w[prefix + "down"] @ ffn_hidden
    return history.mean() + history.std() * np.sinh(
        w["head.weight"] @ states[0] + w["head.bias"]
    )


def find_connected_components(nodes, is_adjacent) -> list[set]:
    """Find connected components by flood fill, testing node pairs for adjacency."""
    unvisited, components = set(nodes), []
    while unvisited:
        frontier = [unvisited.pop()]
        components.append(set(frontier))
        while frontier:
            node = frontier.pop()
            neighbors = {other for other in unvisited if is_adjacent(node, other)}
            unvisited -= neighbors
            components[-1] |= neighbors
            frontier += neighbors
    return components


def find_incidents(flagged_buckets: list[dict], rows: list[dict]) -> list[tuple]:
    devices_by_direction = defaultdict(set)
    for row in rows:
        devices_by_direction[row["direction"]] |= {row["device_id"]} - {None, "None"}

    def is_adjacent(a, b):
        is_close_in_time = abs(a[0] - b[0]) <= timedelta(minutes=15)
        return is_close_in_time and (
            a[1] == b[1]
            or bool(devices_by_direction[a[1]] & devices_by_direction[b[1]])
        )

    components = find_connected_components(
        [(bucket["bucket_start"], bucket["direction"]) for bucket in flagged_buckets],
        is_adjacent,
    )
    return sorted(
        (direction, start, *min(component), len(component))
        for component in components
        for start, direction in component
    )


def average_path_length(size: int) -> float:
    return (
        float(size - 1)
        if size <= 2
        else 2 * (np.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size
    )


def compute_isolation_scores(
    training_data: np.ndarray, points: np.ndarray, trees: int
) -> np.ndarray:
    """Compute isolation forest scores, building and traversing each independent tree in a single recursive pass."""
    rng = np.random.default_rng(0)
    sample_size = min(256, len(training_data))
    points, inverse_indices = np.unique(points, axis=0, return_inverse=True)
    path_lengths = np.zeros(len(points))

    def accumulate_path_lengths(sample, indices, depth):
        varying_features = np.flatnonzero(np.ptp(sample, axis=0))
        if not len(varying_features) or depth == np.ceil(np.log2(sample_size)):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(varying_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less_equal, np.greater):
            accumulate_path_lengths(
                sample[compare(sample[:, feature], threshold)],
                indices[compare(points[indices, feature], threshold)],
                depth + 1,
            )

    for _ in range(trees):
        accumulate_path_lengths(
            rng.choice(training_data, sample_size, replace=False),
            np.arange(len(points)),
            0,
        )
    return 2 ** (
        -path_lengths[inverse_indices] / trees / average_path_length(sample_size)
    )
