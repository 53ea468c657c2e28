"""End-to-end jobs composed from the operators: the training run, the exploration
report and the model diagnostics."""
