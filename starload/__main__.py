"""Entry point for `python -m starload`."""

from starload.cli import main

if __name__ == "__main__":
    main()
