"""Entry point for ``python -m chargeloom``."""

from chargeloom.cli import main

if __name__ == "__main__":
    main()
