"""Operational marketplace reports: payments, supply, group buys, sales and the buyer network."""
