"""Entry point for ``python -m sensorlake`` and for ``spark-submit``."""

from sensorlake.cli import main

if __name__ == "__main__":
    main()
