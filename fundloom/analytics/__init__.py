"""Price, portfolio, fund flow and investor analytics built on the cleaned tables."""
