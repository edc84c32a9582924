"""Model training by distributed aggregation, and batch inference with pretrained models.

Rows stay on the executors; only bounded-size parameters and statistics are transferred. Trainers take a list of fit
configurations, so all folds and settings in a hyperparameter search share the same scans.
"""
