"""Brute-force pandas reference implementations used to verify the distributed trainers."""

import hashlib

import numpy as np
import pandas as pd

IMPURITIES = {
    "entropy": lambda p: -p * np.log2(np.where(p > 0, p, 1)),
    "gini": lambda p: p * (1 - p),
    "root": lambda p: np.sqrt(p * (1 - p)),
}


def impurity(counts: np.ndarray, criterion: str) -> np.ndarray:
    return IMPURITIES[criterion](
        counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    ).sum(axis=-1)


def holds(df: pd.DataFrame, node: dict) -> pd.Series:
    if node["feature"] not in df:
        return pd.Series(False, index=df.index)
    values = df[node["feature"]]
    return (
        values == node["category"]
        if node.get("threshold") is None
        else values >= node["threshold"]
    )


def grow_tree(
    df, categorical, numeric=(), criterion="entropy", max_depth=None, label="label"
) -> dict[str, dict]:
    """Fit a decision tree and return its nodes by id. Each candidate split is scored with its own row mask."""
    classes = [0, 1] if label == "label" else sorted(set(df[label]))
    nodes, stack = {}, [("r", df)]
    while stack:
        node_id, node_df = stack.pop()
        one_hot = (node_df[label].to_numpy()[:, None] == np.array(classes)).astype(
            float
        )
        counts = one_hot.sum(axis=0)
        node = nodes[node_id] = dict.fromkeys(("feature", "category", "threshold"))
        node |= {
            "counts": [int(count) for count in counts],
            "prediction": classes[counts.argmax()],
            "gain": 0.0,
        }
        if len(node_id) - 1 == max_depth or np.count_nonzero(counts) == 1:
            continue
        for name in (*categorical, *numeric):
            if name in numeric:
                column = node_df[name].to_numpy(float)
                values = np.unique(column[np.isfinite(column)]).tolist()
                left = np.array(
                    [(column >= value) @ one_hot for value in values]
                ).reshape(-1, len(classes))
            else:
                codes, values = pd.factorize(node_df[name], sort=True)
                left = np.array(
                    [(codes == code) @ one_hot for code in range(len(values))]
                )
            p_left = left.sum(axis=1) / len(node_df)
            child_impurity = p_left * impurity(left, criterion) + (
                1 - p_left
            ) * impurity(counts - left, criterion)
            for value, gain in zip(
                values, (impurity(counts, criterion) - child_impurity).tolist()
            ):
                if round(gain, 12) > round(node["gain"], 12):
                    category, threshold = (
                        (None, value) if name in numeric else (value, None)
                    )
                    node |= {
                        "feature": name,
                        "category": category,
                        "threshold": threshold,
                        "gain": gain,
                    }
        if node["feature"]:
            mask = holds(node_df, node)
            stack += [(node_id + "0", node_df[mask]), (node_id + "1", node_df[~mask])]
    return nodes


def route_to_leaves(df: pd.DataFrame, nodes: dict[str, dict]) -> pd.Series:
    leaf_ids = pd.Series("r", index=df.index)
    stack = [("r", df)]
    while stack:
        node_id, node_df = stack.pop()
        if nodes[node_id]["feature"] is None:
            leaf_ids[node_df.index] = node_id
        else:
            mask = holds(node_df, nodes[node_id])
            stack += [(node_id + "0", node_df[mask]), (node_id + "1", node_df[~mask])]
    return leaf_ids


def tree_predictions(
    df: pd.DataFrame, nodes: dict[str, dict], max_depth: int | None = None
) -> np.ndarray:
    prefix_length = None if max_depth is None else max_depth + 1
    return np.array(
        [
            nodes[leaf_id[:prefix_length]]["prediction"]
            for leaf_id in route_to_leaves(df, nodes)
        ]
    )


def pruned_leaves(
    df: pd.DataFrame,
    splits: dict[str, dict],
    node_id: str = "r",
    node_class: int | None = None,
) -> list:
    """Apply reduced-error pruning to a tree stored as splits; return (id, class, row count, error count) per leaf."""
    as_leaf = [(node_id, node_class, len(df), int((df.label != node_class).sum()))]
    if node_id not in splits:
        return as_leaf
    node = splits[node_id]
    mask = holds(df, node)
    subtree_leaves = pruned_leaves(
        df[mask], splits, node_id + "0", node["class_if_true"]
    )
    subtree_leaves += pruned_leaves(
        df[~mask], splits, node_id + "1", node["class_if_false"]
    )
    return (
        as_leaf
        if node_id != "r" and as_leaf[0][3] <= sum(leaf[3] for leaf in subtree_leaves)
        else subtree_leaves
    )


def model_terms(df: pd.DataFrame, categorical, numeric=()) -> list[tuple[str, str]]:
    numeric_terms = [(name, "") for name in ("intercept", *numeric)]
    return numeric_terms + [
        (name, category) for name in categorical for category in sorted(set(df[name]))
    ]


def design_matrix(df: pd.DataFrame, terms) -> np.ndarray:
    def encode_term(feature: str, category: str):
        if feature not in df:
            return np.full(len(df), feature == "intercept")
        return df[feature] == category if df[feature].dtype == object else df[feature]

    return np.column_stack([encode_term(*term) for term in terms]).astype(float)


def sigmoid(z: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-z))


def gradient_descent(
    df: pd.DataFrame, initial: dict, rate: float = 0.1, passes: int = 101
) -> dict:
    """Run full-batch gradient descent from the ``initial`` weights, which are keyed by (feature, category)."""
    x = design_matrix(df, initial)
    y = df.label.to_numpy()
    weights = np.array(list(initial.values()), float)
    for _ in range(passes):
        weights -= rate * (sigmoid(x @ weights) - y) @ x / len(df)
    return dict(zip(initial, weights.tolist()))


def fit(
    df: pd.DataFrame, categorical, numeric=(), rate: float = 0.1, passes: int = 101
) -> dict:
    return gradient_descent(
        df, dict.fromkeys(model_terms(df, categorical, numeric), 0.0), rate, passes
    )


def stochastic_gradient_descent(
    df: pd.DataFrame, terms, rate: float = 0.1, passes: int = 101
) -> dict:
    weights = np.zeros(len(terms))
    examples = list(zip(design_matrix(df, terms), df.label))
    for x, label in examples * passes:
        weights += rate * (label - sigmoid(x @ weights)) * x
    return dict(zip(terms, weights))


def probabilities(df: pd.DataFrame, weights: dict) -> np.ndarray:
    return sigmoid(design_matrix(df, weights) @ np.array(list(weights.values())))


def objective(df: pd.DataFrame, weights: dict, penalty: float = 0.0) -> float:
    z = design_matrix(df, weights) @ np.array(list(weights.values()))
    squared_norm = sum(
        weight**2 for (feature, _), weight in weights.items() if feature != "intercept"
    )
    return (
        np.logaddexp(0, np.where(df.label == 1, -z, z)).mean() + penalty * squared_norm
    )


def minimum_objective(df: pd.DataFrame, terms, penalty: float = 0.0) -> float:
    """Return the minimum L2-regularized log loss, found by Newton's method with step halving."""
    x = design_matrix(df, terms)
    y = df.label.to_numpy()
    ridge = np.array(
        [0 if feature == "intercept" else 2 * penalty for feature, _ in terms]
    )

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * y) * (x @ weights)).mean() + ridge @ weights**2 / 2
        )

    weights = np.zeros(len(terms))
    for _ in range(40):
        p = sigmoid(x @ weights)
        hessian = (x.T * (p * (1 - p))) @ x / len(x) + np.diag(ridge + 1e-11)
        step = np.linalg.solve(hessian, (p - y) @ x / len(x) + ridge * weights)
        weights = min(
            [weights, *(weights - step / 2**halvings for halvings in range(12))],
            key=compute_loss,
        )
    return compute_loss(weights)


def split(df: pd.DataFrame, id_column: str) -> pd.DataFrame:
    """Add a ``split`` column stratified by label, ordering by the MD5 of ``42:id`` with largest-remainder quotas."""
    digests = df[id_column].map(
        lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest()
    )
    remaining = df.label[digests.sort_values().index]
    assignments = pd.Series("train", df.index)
    for split_name, denominator in (("test", 20), ("validation", 17)):
        target_size = -(-3 * len(remaining) // denominator)
        quotas, remainders = divmod(
            remaining.value_counts().sort_index() * target_size, len(remaining)
        )
        quotas[
            (-remainders).sort_values(kind="stable").index[: target_size - quotas.sum()]
        ] += 1
        selected = remaining.groupby(remaining).cumcount() < remaining.map(quotas)
        assignments[remaining.index[selected]], remaining = (
            split_name,
            remaining[~selected],
        )
    return df.assign(split=assignments)


def metrics(labels, predictions) -> dict:
    labels = np.asarray(labels, bool)
    predictions = np.asarray(predictions, bool)
    tp = int((labels & predictions).sum())
    fp = int((~labels & predictions).sum())
    fn = int((labels & ~predictions).sum())
    tn = int((~labels & ~predictions).sum())
    fractions = {
        "accuracy": (tp + tn, len(labels)),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
    }
    fractions["f1"] = (2 * tp, 2 * tp + fp + fn)
    scores = {
        name: num / denom if denom else 0.0 for name, (num, denom) in fractions.items()
    }
    return {"tp": tp, "fp": fp, "fn": fn, "tn": tn, "n": len(labels), **scores}
