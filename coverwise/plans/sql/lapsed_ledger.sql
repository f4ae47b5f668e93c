SELECT risk_key, renewal_seq, amendment_seq, entry_at, text, paid_amount, premium, deposit, insurer,
       sha256(COALESCE(CAST(risk_key AS VARCHAR), '') || COALESCE(CAST(renewal_seq AS VARCHAR), '')
              || COALESCE(CAST(amendment_seq AS VARCHAR), '') || COALESCE(text, '')
              || COALESCE(strftime(entry_at, '%Y-%m-%d %H:%M:%S.%f'), '')
              || COALESCE(CAST(paid_amount AS VARCHAR), '')) AS row_hash
FROM insurer_ledger
