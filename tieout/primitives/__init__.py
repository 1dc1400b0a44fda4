"""Building blocks that know nothing of ledgers, and keep work spread out however the keys are distributed."""
