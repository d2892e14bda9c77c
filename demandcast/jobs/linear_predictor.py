"""A predictor file for the replay job: a fixed weighted sum of the five features."""

WEIGHTS = [0.6, 0.25, 0.15, 0.01, 0.02]


def predict(matrix):
    return matrix @ WEIGHTS
