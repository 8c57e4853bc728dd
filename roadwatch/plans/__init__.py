"""Multi-step batch plans that read inputs, write datasets and return what they wrote."""
