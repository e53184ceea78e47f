"""NumPy reference implementations of model evaluation metrics, for data that fits in memory."""

import numpy as np
import pandas as pd


def mean_log_loss(probability, target):
    return -np.mean(np.log(np.where(target == 1, probability, 1 - probability)))


def average_precision(label, score):
    return np.mean(
        [label[score >= threshold].mean() for threshold in score[label == 1]]
    )


def roc_auc(label, score):
    is_positive = np.asarray(label) == 1
    ranks = pd.Series(np.asarray(score)).rank()[is_positive]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (~is_positive).sum()


def f1(label, prediction):
    return 2 * (label & prediction).sum() / (label.sum() + prediction.sum())
