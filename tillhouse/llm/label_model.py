"""A generative label model over noisy labelling functions (LFs), and a linear classifier trained on its soft labels.

Both are fitted to small summaries computed in Spark: vote pattern counts and a bounded sample of features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO, ABSTAIN, YES = 0, 1, 2
UNLABELLED = -1

# Per-class vote pseudocounts, encoding the prior that an LF is more often right than wrong.
_PRIOR_VOTE_COUNTS = np.array([[0.5, 0.5, 0.05], [0.25, 0.25, 0.5]])
# Minimum fraction of an LF's entropy that another LF must explain to become its parent.
_MIN_DEPENDENCE = 0.1
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """Tree-augmented naive Bayes model in which each LF's vote depends on the latent class and its parent's vote.

    The parent is the most correlated LF, so correlated errors are not double-counted. An independent LF is its own
    parent. ``chances[lf, class, parent_vote, vote]`` is the conditional probability table, which captures both
    accuracies and correlations.
    """

    prior: np.ndarray
    parents: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Run expectation maximization on patterns of ``votes`` that occur ``counts`` times.

        Known ``labels`` (0 or 1) are held fixed and also inform unlabelled rows with the same vote pattern. No labelled
        rows are required: posteriors are initialized from a weighted vote share, in which votes that an LF casts
        rarely weigh more.
        """
        _, pattern_ids = np.unique(votes, axis=0, return_inverse=True)
        num_labelled, num_positive = (
            np.bincount(pattern_ids, counts * mask)[pattern_ids]
            for mask in (labels != UNLABELLED, labels == 1)
        )
        yes_score, no_score = (
            (votes == vote)
            @ -np.log((counts @ (votes == vote) + 1) / (counts.sum() + 1))
            for vote in (YES, NO)
        )
        posterior = yes_score / (yes_score + no_score + 1e-9)
        for _ in range(_MAX_ITERATIONS):
            soft_labels = np.where(
                labels == UNLABELLED,
                (num_positive + posterior) / (num_labelled + 1),
                labels,
            )
            model = cls._most_likely(
                votes,
                counts[:, None] * np.stack([1 - soft_labels, soft_labels], axis=1),
            )
            prev_posterior = posterior
            posterior = model.posterior(votes)
            if np.abs(posterior - prev_posterior).max(initial=0) < 1e-4:
                break
        return model

    @classmethod
    def _most_likely(cls, votes: np.ndarray, class_counts: np.ndarray) -> LabelModel:
        num_lfs = votes.shape[1]
        one_hot = np.eye(3)[votes].reshape(len(votes), 3 * num_lfs)
        joint_counts = np.stack(
            [(one_hot.T * counts) @ one_hot for counts in class_counts.T]
        ).reshape(2, num_lfs, 3, num_lfs, 3)
        marginals = (class_counts.T @ one_hot).reshape(
            2, num_lfs, 3
        ) + _PRIOR_VOTE_COUNTS[:, None]
        marginals /= marginals.sum(axis=2, keepdims=True)
        parents = _build_dependency_tree(joint_counts)
        pair_counts = (
            joint_counts[:, parents, :, np.arange(num_lfs)]
            + marginals.transpose(1, 0, 2)[:, :, None]
        )
        for lf in np.flatnonzero(parents == np.arange(num_lfs)):
            pair_counts[lf] = marginals[:, lf, None]
        prior = class_counts.sum(axis=0) + [1, 0.1]
        return cls(
            prior / prior.sum(),
            parents,
            pair_counts / pair_counts.sum(axis=3, keepdims=True),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        likelihoods = self.chances[
            np.arange(len(self.parents)), :, votes[:, self.parents], votes
        ]
        log_joint = np.log(self.prior) + np.log(likelihoods).sum(axis=1)
        return _sigmoid(log_joint[:, 1] - log_joint[:, 0])


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit a logistic regression to soft targets using bounded Newton steps, and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + l2_penalty * weights
        hessian = (features.T * (probs * (1 - probs))) @ features + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _build_dependency_tree(joint_counts: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree of class-conditional mutual information.

    Follows Chow and Liu (1968). Weak edges are pruned, or they would explain agreement that is really due to the class.
    """
    observed = joint_counts + 1e-9
    expected = (
        observed.sum(2, keepdims=True)
        * observed.sum(4, keepdims=True)
        / observed.sum((2, 4), keepdims=True)
    )
    mutual_info = (observed * np.log(observed / expected)).sum(axis=(0, 2, 4))
    parents = np.arange(len(mutual_info))
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        edge_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        in_tree[child] = True
        if mutual_info[parent, child] > _MIN_DEPENDENCE * mutual_info[child, child] + 1:
            parents[child] = parent
    return parents


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
