"""Models trained on the ledger to prioritize audit work. They rank and suggest, but never flag or modify entries."""
