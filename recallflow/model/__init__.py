"""The recall model: feature vectors, split, boosted trees, evaluation and bundles."""
