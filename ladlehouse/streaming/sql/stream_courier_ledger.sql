-- uses: courier_ledger
SELECT * EXCLUDE (courier_ref) FROM courier_ledger
