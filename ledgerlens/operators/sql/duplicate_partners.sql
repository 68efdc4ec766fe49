-- Partners sharing a cleansed name, street, phone or bank account.
WITH v AS (
  SELECT DISTINCT attribute, value, partner_id FROM (
    SELECT 'name' AS attribute, upper(replace(regexp_replace(name, '[^\p{L}\p{Nd}]', '', 'g'), 'ß', 'ss')) AS value, partner_id FROM partners
    UNION ALL SELECT 'street', upper(replace(regexp_replace(street, '[^\p{L}\p{Nd}]', '', 'g'), 'ß', 'ss')), partner_id FROM partners
    UNION ALL SELECT 'phone', regexp_replace(phone, '[^0-9]', '', 'g'), partner_id FROM partners
    UNION ALL SELECT 'bank_account', trim(bank_account), partner_id FROM partners
  ) WHERE value IS NOT NULL AND value <> ''
)
SELECT * FROM (SELECT v.*, count(*) OVER (PARTITION BY attribute, value) AS partners FROM v) WHERE partners >= 2
