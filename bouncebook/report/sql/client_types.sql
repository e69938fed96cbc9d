-- Every risk rating with the kind of client.
SELECT *, if(existing_customer = 1, 'Existing', 'New') AS client_type FROM loan_risk
