-- Leavers, movers and expired or disabled users: what they entered afterwards, and who can still open periods.
with recursive edges as (
    select distinct role as parent, unnest(children) as child from roles
), closure(top, member) as (
    select role, role from roles
    union
    select c.top, e.child from closure c join edges e on e.parent = c.member
), granted as (
    select distinct u.user_id, a.auth_id, a.object, a.field, a.low, a.high
    from (select user_id, unnest(roles) as role from users
          where coalesce(trim(user_group), '') not in ('DISABLED_AD', 'HR TERMINATE')
            and valid_from <= date '2024-12-31' and coalesce(valid_to, date '9999-12-31') >= date '2024-12-31') u
    join closure c on c.top = u.role
    join (select role, unnest(authorisations) as a from roles) r on r.role = c.member
), checks as (
    select c.object, c.field, c.value from (select unnest(checks) as c from transactions where tcode = 'OB52')
    where c.value is not null
), met as (
    select g.user_id, g.object, g.auth_id
    from granted g join checks k on k.object = g.object and k.field = g.field
     and (k.value glob g.low or (trim(coalesce(g.high, '')) <> '' and k.value between g.low and g.high))
    group by g.user_id, g.object, g.auth_id having count(distinct (k.field, k.value)) = (select count(*) from checks c where c.object = g.object)
), opener as (
    select user_id from met group by user_id having count(distinct object) = (select count(distinct object) from checks)
), move as (
    select user_id, m.begins, m.action,
           lead(m.begins, 1, date '9999-12-31') over (partition by user_id order by m.begins, m.action) as until
    from (select user_id, unnest(moves) as m from users)
), entry as (
    select distinct company, fiscal_year, doc_id, upper(trim(user_id)) as user_id, entry_date from doc_headers
), acted as (
    select u.user_id, count(*) as entries, max(e.entry_date) as last_entry,
           count(*) filter (exists (select 1 from move m where m.user_id = u.user_id and m.action in ('10', '22')
                                    and e.entry_date >= m.begins and e.entry_date < m.until)) as after_leaving,
           count(*) filter (e.entry_date > u.valid_to) as after_expiry
    from users u join entry e on e.user_id = u.user_id group by u.user_id
), state as (
    select u.user_id, user_type, coalesce(trim(user_group) in ('DISABLED_AD', 'HR TERMINATE'), false) as disabled, valid_to,
           (select min(begins) from move m where m.user_id = u.user_id and action in ('10', '22')
            and begins <= date '2024-12-31' and until > date '2024-12-31') as left_on,
           (select max(begins) from move m where m.user_id = u.user_id and action = '02' and begins <= date '2024-12-31') as job_changed_on,
           coalesce(entries, 0) as entries, coalesce(after_leaving, 0) as entries_after_leaving,
           coalesce(after_expiry, 0) as entries_after_expiry, last_entry,
           u.user_id in (select user_id from opener) as opens_periods
    from users u left join acted a on a.user_id = u.user_id
)
select *, entries_after_leaving > 0 or entries_after_expiry > 0
          or (disabled and left_on is null and coalesce(valid_to >= date '2024-12-31', true) and entries > 0)
          or (opens_periods and (left_on is not null or coalesce(valid_to < date '2024-12-31', false) or disabled
                                 or job_changed_on is not null)) as needs_review
from state
