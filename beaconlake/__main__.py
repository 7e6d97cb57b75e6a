"""Entry point for ``python -m beaconlake`` and for spark-submit."""

from beaconlake.cli import main

if __name__ == "__main__":
    main()
