SELECT d.* FROM ledger_detail d
WHERE NOT EXISTS (SELECT 1 FROM ledger_entry h WHERE h.company = d.company AND h.entry_no = d.entry_no)
