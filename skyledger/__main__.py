"""Entry point for ``python -m skyledger``, also usable as the ``spark-submit`` script."""

from skyledger.cli import main

if __name__ == "__main__":
    main()
