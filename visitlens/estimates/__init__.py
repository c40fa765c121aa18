"""Statistical estimation: sketches, sampling, confidence intervals and survey weights."""
