-- Visited brand spellings without a record, and the known brand that folds to the same name.
with folded as (
    select brand, replace(trim(lower(nfc_normalize(brand)), ' '), '’', '''') as name
    from (select brand from visits union select brand from brands)
),
suggestions as (
    select name, min(brand) as suggested_brand from folded join brands using (brand) group by all
)
select
    brand,
    count(*) as visits,
    min(visit_date) as first_date,
    max(visit_date) as last_date,
    suggested_brand
from visits
anti join brands using (brand)
join folded using (brand)
left join suggestions using (name)
group by all
