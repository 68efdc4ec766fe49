with recursive edges as (
    select distinct role as parent, unnest(children) as child from roles
), closure(top, member) as (
    select role, role from roles
    union
    select c.top, e.child from closure c join edges e on e.parent = c.member
), held as (
    select distinct user_id, unnest(roles) as granting_role
    from users
    where (user_group is null or trim(user_group) not in ('DISABLED_AD', 'HR TERMINATE'))
      and (valid_from is null or valid_from <= date '2024-12-31')
      and (valid_to is null or valid_to >= date '2024-12-31')
), authorisation as (
    select distinct role, a.auth_id, a.object, a.field, a.low, a.high
    from (select role, unnest(authorisations) as a from roles)
), grants as (
    select h.user_id, h.granting_role, a.*
    from held h join closure c on c.top = h.granting_role join authorisation a on a.role = c.member
), checks as (
    select distinct tcode, c.object, c.field, c.value
    from (select tcode, unnest(checks) as c from transactions) where c.value is not null
), met as (
    -- no check of the object is left without a fitting value in the same authorisation
    select t.tcode, t.object, g.auth_id
    from (select distinct tcode, object from checks) t
    join (select distinct auth_id, object from authorisation) g using (object)
    where not exists (
        select 1 from checks k
        where k.tcode = t.tcode and k.object = t.object and not exists (
            select 1 from authorisation a
            where a.auth_id = g.auth_id and a.object = k.object and a.field = k.field
              and (k.value glob a.low or (trim(coalesce(a.high, '')) <> '' and k.value between a.low and a.high))))
), runs as (
    select g.user_id, m.tcode, list_sort(list(distinct g.granting_role)) as granting_roles
    from met m join (select distinct user_id, granting_role, auth_id from grants) g using (auth_id)
    group by g.user_id, m.tcode
    having count(distinct m.object) = (select count(distinct object) from checks c where c.tcode = m.tcode)
), rules as (
    select distinct r.rule_id, r.risk, tcode from (select unnest(rules) as r, tcode from transactions)
)
select user_id, rule_id, min(risk) as risk, list_sort(list(distinct tcode)) as tcodes,
       list_sort(list_distinct(flatten(list(granting_roles)))) as granting_roles
from runs join rules using (tcode)
group by user_id, rule_id
having count(distinct tcode) = (select count(*) from rules r where r.rule_id = rules.rule_id)
