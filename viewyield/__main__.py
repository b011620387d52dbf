"""``python -m viewyield JOB DATA_DIR OUT_DIR``: run one job (see ``viewyield.cli``)."""

from viewyield.cli import main

main()
