-- uses: document_envelopes, inserted_documents
SELECT batch_id, if(invalid > 0, 'refused', 'loaded') AS status, offered, invalid, inserted,
       if(invalid > 0, 0, offered - inserted) AS skipped
FROM (SELECT batch_id, count(*) AS offered, count(*) FILTER (NOT valid) AS invalid,
             count(*) FILTER (document_seq IN (SELECT document_seq FROM inserted_documents)) AS inserted
      FROM document_envelopes GROUP BY batch_id)
