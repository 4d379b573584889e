-- Whether the whole remark is an e-mail address; one trailing line feed is allowed.
SELECT ReceiptID, Remarks,
       coalesce(regexp_full_match(Remarks, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?'), false) AS is_email
FROM delivery_receipts
