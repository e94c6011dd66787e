"""The ledger, which tracks exported lines and each subscription's fulfilment progress."""
