"""A linear-chain conditional random field (Lafferty et al., 2001) with the states boilerplate (0) and content (1)."""

from dataclasses import dataclass

import numpy as np

from churnmill.llm.fitting import adam

PRIOR_VARIANCE = 16.0
TRAINING_STEPS = 120


@dataclass(frozen=True)
class LineCrf:
    """A CRF that scores ``features @ weights`` per content line, plus ``transitions`` between adjacent lines."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a mask of content lines using Viterbi decoding. ``lengths`` holds each text's line count."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        emissions = (features @ self.weights).tolist()
        labels = []
        end = 0
        for length in lengths[lengths > 0].tolist():
            start, end = end, end + length
            score_0 = 0.0
            score_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                to_0 = (score_0 + trans_00, score_1 + trans_10)
                to_1 = (score_0 + trans_01, score_1 + trans_11)
                backpointers.append((to_0[1] >= to_0[0], to_1[1] >= to_1[0]))
                score_0, score_1 = max(to_0), max(to_1) + emission
            path = [score_1 >= score_0]
            for backpointer in reversed(backpointers):
                path.append(backpointer[path[-1]])
            labels += reversed(path)
        return np.array(labels, bool)

    def refit(self, features: np.ndarray, labels: np.ndarray) -> "LineCrf":
        """Fit a MAP estimate on equal-length labelled sequences, with a Gaussian prior centred on this model."""
        states = np.eye(2)[labels.astype(int)]
        observed = _sufficient_statistics(
            features, states, states[:, :-1, :, None] * states[:, 1:, None, :]
        )
        prior_mean = np.concatenate([self.weights, self.transitions.ravel()])

        def build_model(parameters: np.ndarray) -> LineCrf:
            return LineCrf(parameters[:-4], parameters[-4:].reshape(2, 2))

        def compute_gradient(parameters: np.ndarray) -> np.ndarray:
            expected = _sufficient_statistics(
                features, *build_model(parameters).marginals(features)
            )
            return expected - observed + (parameters - prior_mean) / PRIOR_VARIANCE

        return build_model(adam(compute_gradient, prior_mean, TRAINING_STEPS, rate=0.3))

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute state marginals for each line and each pair of adjacent lines using forward-backward."""
        emissions = (features @ self.weights)[:, :, None] * np.arange(2)
        forward = emissions.copy()
        backward = emissions.copy()
        for step in range(1, features.shape[1]):
            forward[:, step] += np.logaddexp.reduce(
                forward[:, step - 1, :, None] + self.transitions, axis=1
            )
            backward[:, -1 - step] += np.logaddexp.reduce(
                backward[:, -step, None, :] + self.transitions, axis=2
            )
        log_partition = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        log_pair_probs = (
            (forward[:, :-1] - log_partition)[..., None]
            + self.transitions
            + backward[:, 1:, None, :]
        )
        return np.exp(forward + backward - emissions - log_partition), np.exp(
            log_pair_probs
        )


def _sufficient_statistics(
    features: np.ndarray, state_probs: np.ndarray, pair_probs: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [
            np.tensordot(state_probs[:, :, 1], features, 2),
            pair_probs.sum(axis=(0, 1)).ravel(),
        ]
    )
