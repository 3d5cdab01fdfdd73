"""Test feature binning."""

import numpy as np

from presslake.models.binned import NUM_BINS, BinnedBlock, binned_blocks
from presslake.models.training_set import TrainingSet
from tests.test_models import make_features_df


def test_binning_is_consistent_with_tree_split_thresholds(spark):
    values = np.array([[-np.inf, -1, 0, 0.5, 1, 29.5, 30, 31, np.inf, np.nan]]).T
    bin_edges = np.append(np.arange(NUM_BINS - 1.0), np.inf)[None]
    train = TrainingSet.of(make_features_df(spark, values, np.array([0] * 5 + [1] * 5)))
    block = BinnedBlock.unpacked(*binned_blocks(train, bin_edges).first())
    assert ((block.bins.T > np.arange(NUM_BINS)) == (values > bin_edges)).all()
