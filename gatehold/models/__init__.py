"""Flight delay models. Training is distributed; only fitted parameters leave the executors."""
