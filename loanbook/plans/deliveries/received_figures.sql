-- The accepted deliveries that carried a valid document, with its figures.
SELECT v.*, finished_at, place
FROM ${sent_document_validation} v
JOIN ${distinct_deliveries} USING (delivery_id)
WHERE accepted AND verdict = 'valid'
