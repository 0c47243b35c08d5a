"""Entry point for ``python -m reelrank``."""

from reelrank.cli import main

if __name__ == "__main__":
    main()
